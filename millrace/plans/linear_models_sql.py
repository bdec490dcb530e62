"""DuckDB SQL for the naive Bayes predictions."""

from millrace.plans.examples_sql import FEATURE_VALUES


def _naive_bayes_sql(feature_values_sql: str, log_likelihood: str) -> str:
    return f"""
WITH cells AS ({feature_values_sql}), model AS (
    SELECT binary_label AS class, feature_no, count(*) AS n_rows, sum(value) AS total,
           sum(sum(value)) OVER (PARTITION BY binary_label) AS class_total
    FROM cells WHERE fold = 'train' GROUP BY binary_label, feature_no
), scores AS (
    SELECT point_id, fold, binary_label, class, ln(n_rows + 1) + sum({log_likelihood}) AS score
    FROM cells JOIN model USING (feature_no) GROUP BY point_id, fold, binary_label, class, n_rows
), odds AS (
    SELECT *, exp(score - max(score) OVER (PARTITION BY point_id)) AS odds FROM scores
)
SELECT point_id, fold, binary_label, min(class) FILTER (odds > 1 - 1e-12) AS prediction,
       sum(class * odds) / sum(odds) AS probability
FROM odds GROUP BY ALL
"""


MULTINOMIAL_PREDICTIONS = _naive_bayes_sql(
    f"SELECT * REPLACE (abs(value) AS value) FROM ({FEATURE_VALUES}) WHERE binary_label IN (0, 1)",
    "value * ln((total + 1) / (class_total + 16))",
)

BERNOULLI_PREDICTIONS = _naive_bayes_sql(
    """
    SELECT point_id, fold, binary_label, feature_no, categories[feature_no] AS value
    FROM points, range(1, 9) AS t(feature_no)
    WHERE binary_label IN (0, 1) AND len(list_filter(categories[:8], lambda x: x IN (0, 1))) = 8
    """,
    "ln((if(value = 1, total, n_rows - total) + 1) / (n_rows + 2))",
)
