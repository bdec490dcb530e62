"""DuckDB reference query for tree model feature validation."""

INPUT_VALIDITY = """
WITH inputs AS (
    SELECT n::INT AS input_no, if(n <= 16, 'nominal', 'numeric') AS kind,
           CASE WHEN n <= 8 THEN 2 WHEN n <= 16 THEN 20 END AS arity
    FROM range(1, 33) AS t(n)
)
SELECT input_no, kind, arity,
       count(*) FILTER (categories[input_no] BETWEEN 0 AND arity - 1
                        OR (arity IS NULL AND isfinite(features[input_no - 16]))) AS n_valid,
       count(point_id) - n_valid AS n_invalid
FROM inputs LEFT JOIN points ON len(categories) = 16 AND len(features) = 16
GROUP BY input_no, kind, arity
"""
