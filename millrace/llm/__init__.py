"""Text corpus preparation for language-model training.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. ``jobs`` applies
each of them to a directory of tables. Nothing else in Millrace depends on this package.
"""
