"""DuckDB SQL for the matrix products."""

BLOCK_PRODUCT = """
WITH entries AS (
    SELECT matrix_name, block_row, block_col, i::INT AS i, j::INT AS j,
           CASE WHEN i < n_rows AND j < n_cols THEN cells[j * n_rows + i + 1] ELSE 0 END AS entry
    FROM matrix_blocks, range(16) AS a(i), range(16) AS b(j)
    WHERE n_rows BETWEEN 1 AND 16 AND n_cols BETWEEN 1 AND 16 AND len(cells) = n_rows::BIGINT * n_cols
      AND len(list_filter(cells, lambda x: isfinite(x))) = len(cells)
)
SELECT a.block_row, b.block_col, a.i, b.j, sum(a.entry * b.entry) AS entry
FROM entries AS a JOIN entries AS b ON a.block_col = b.block_row AND a.j = b.i
WHERE a.matrix_name = 'a' AND b.matrix_name = 'b' GROUP BY ALL
"""

TWO_STEP_SIMILARITIES = """
WITH edges AS (FROM similarity_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND isfinite(weight))
SELECT a.src AS i, b.dst AS j, sum(a.weight * b.weight) AS entry
FROM edges AS a JOIN edges AS b ON a.dst = b.src GROUP BY ALL
"""
