"""DuckDB reference queries for the valid rows of the ``points`` table."""

FINITE_POINTS = """
SELECT * FROM points
WHERE len(features) = 16 AND len(list_filter(features, lambda x: isfinite(x))) = 16
"""

FEATURE_VALUES = f"""
SELECT * EXCLUDE (features, categories), unnest(features) AS value,
       generate_subscripts(features, 1)::INT AS feature_no
FROM ({FINITE_POINTS})
"""
