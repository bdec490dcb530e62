"""DuckDB reference queries for the statistics jobs."""

from millrace.plans.examples_sql import FEATURE_VALUES

COLUMN_SUMMARY = f"""
SELECT feature_no, count(*) AS n_rows, avg(value) AS mean_value,
       coalesce(var_samp(value), 0) AS sample_variance, min(value) AS min_value,
       max(value) AS max_value, count(*) FILTER (value <> 0) AS n_nonzero,
       sum(abs(value)) AS norm_l1, sqrt(sum(value * value)) AS norm_l2
FROM ({FEATURE_VALUES}) GROUP BY feature_no
"""


def _correlation_sql(values_sql: str) -> str:
    return f"""
WITH cells AS ({values_sql}), pairs AS (
    SELECT a.feature_no AS i, b.feature_no AS j, nullif(corr(a.value, b.value), 'NaN') AS correlation
    FROM cells AS a JOIN cells AS b USING (point_id) GROUP BY ALL
)
SELECT i::INT AS i, j::INT AS j, correlation
FROM range(1, 17) AS a(i) CROSS JOIN range(1, 17) AS b(j) LEFT JOIN pairs USING (i, j)
"""


PEARSON_MATRIX = _correlation_sql(FEATURE_VALUES)

SPEARMAN_MATRIX = _correlation_sql(f"""
SELECT point_id, feature_no, avg(place) OVER (PARTITION BY feature_no, raw) AS value
FROM (SELECT point_id, feature_no, value AS raw,
             row_number() OVER (PARTITION BY feature_no ORDER BY value) AS place
      FROM ({FEATURE_VALUES}))
""")


def _with_p_value(statistics_sql: str) -> str:
    """Add a chi-square p-value, summing the lower-tail power series past its peak to six-decimal accuracy."""
    return f"""
SELECT *, CASE WHEN statistic <= 0 THEN 1
               WHEN statistic > degrees_of_freedom + 20 * sqrt(degrees_of_freedom) + 100 THEN 0
               ELSE round(1 - list_sum(list_transform(
                   range((30 * sqrt(degrees_of_freedom))::BIGINT + 300),
                   lambda n: exp((degrees_of_freedom / 2 + n) * ln(statistic / 2) - statistic / 2
                                 - lgamma(degrees_of_freedom / 2 + n + 1)))), 6) END AS p_value
FROM ({statistics_sql})
"""


UNIFORMITY_TESTS = _with_p_value("""
WITH counts AS (
    SELECT column_name, count(*) AS observed, avg(count(*)) OVER (PARTITION BY column_name) AS expected
    FROM (SELECT 'rec_key' AS column_name, rec_key AS text FROM kv_records
          UNION ALL SELECT 'rec_value', rec_value FROM kv_records)
    WHERE text IS NOT NULL GROUP BY column_name, text
)
SELECT column_name, sum(observed)::BIGINT AS n_rows, count(*) AS n_categories,
       sum((observed - expected) ** 2 / expected) AS statistic, count(*) - 1 AS degrees_of_freedom
FROM counts GROUP BY column_name
""")


def _independence_test_sql(observations_sql: str) -> str:
    return _with_p_value(f"""
WITH seen AS ({observations_sql}), grid AS (
    SELECT test, a, b, n_rows, a_total * b_total / n_rows AS expected
    FROM (SELECT test, a, count(*) AS a_total FROM seen GROUP BY ALL)
    JOIN (SELECT test, b, count(*) AS b_total FROM seen GROUP BY ALL) USING (test)
    JOIN (SELECT test, count(*) AS n_rows FROM seen GROUP BY ALL) USING (test)
)
SELECT test, n_rows, sum((coalesce(observed, 0) - expected) ** 2 / expected) AS statistic,
       (count(DISTINCT a) - 1) * (count(DISTINCT b) - 1) AS degrees_of_freedom
FROM grid LEFT JOIN (SELECT test, a, b, count(*) AS observed FROM seen GROUP BY ALL) USING (test, a, b)
GROUP BY test, n_rows
""")


_WORD_COUNTRY_CHI_SQUARE = _independence_test_sql("""
SELECT 0 AS test, search_word AS a, country_code AS b FROM uservisits
WHERE a IS NOT NULL AND b IS NOT NULL
""")

_FEATURE_LABEL_CHI_SQUARE = _independence_test_sql("""
SELECT generate_subscripts(categories, 1) AS test, unnest(categories) AS a, binary_label AS b
FROM points WHERE len(categories) = 16 AND list_count(categories) = 16 AND binary_label IN (0, 1)
""")

WORD_COUNTRY_TEST = f"SELECT * EXCLUDE (test) FROM ({_WORD_COUNTRY_CHI_SQUARE})"

FEATURE_LABEL_TESTS = f"""
SELECT test::INT AS category_no, * EXCLUDE (test, n_rows) FROM ({_FEATURE_LABEL_CHI_SQUARE})
"""
