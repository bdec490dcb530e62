"""Analysis of cluster logs, given as a table of ``(file_path, line_no, line)``."""
