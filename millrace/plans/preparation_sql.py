"""DuckDB reference queries for the data preparation jobs."""

from millrace.plans.parsing_sql import finite_decimal, tokens

_LABELED_LINES = f"""(
SELECT file_path, line_no, split(file_path, '/')[1] AS fold, {tokens("line")} AS t,
       {finite_decimal("t[1]")} AS label_value
FROM import_lines WHERE regexp_matches(file_path, '^(train|test)/') AND label_value IS NOT NULL)"""

_VALUE = finite_decimal("substr(pair, instr(pair, ':') + 1)")

SPARSE_POINTS = rf"""
WITH parsed AS (
    SELECT *, list_transform(t[2:], lambda pair: {_VALUE}) AS numbers,
           list_transform(t[2:], lambda pair:
               try_cast(regexp_extract(pair, '^(\d{{1,9}}):', 1) AS INT)) AS indices
    FROM {_LABELED_LINES}
), good AS (
    SELECT *, coalesce(max(indices[-1]) FILTER (fold = 'train') OVER (), 0) AS width
    FROM parsed
    WHERE list_count(numbers) = len(numbers) AND coalesce(indices[1], 1) >= 1
      AND indices IS NOT DISTINCT FROM list_sort(list_distinct(indices))
)
SELECT file_path, line_no, indices[n] AS feature_no, fold, label_value, width,
       numbers[n] AS feature_value
FROM (SELECT *, unnest(generate_series(1, greatest(len(indices), 1))) AS n FROM good)
WHERE coalesce(indices[-1], 0) <= width
"""

CLASS_DISTRIBUTION = f"""
SELECT label_value, (row_number() OVER (ORDER BY label_value) - 1)::INT AS class_index,
       count(*) FILTER (fold = 'train') AS n_train, count(*) FILTER (fold = 'test') AS n_test,
       count(*) / sum(count(*)) OVER () AS fraction
FROM {_LABELED_LINES} GROUP BY label_value
"""

LABEL_PROFILE = " UNION ALL ".join(f"""
SELECT '{label}' AS column_name, count(*) AS n_values, min({label}) AS min_value,
       max({label}) AS max_value, count(DISTINCT {label}) AS n_distinct,
       coalesce(bool_or({label} <> floor({label})), false) AS has_fraction,
       NOT has_fraction AND n_distinct <= 1000 AS is_classification
FROM points WHERE isfinite({label})
""" for label in ("binary_label", "class_label", "response"))

PRUNED_RATINGS = """
WITH usable AS (
    SELECT user_id, product_id, rating, fold FROM ratings
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(rating)
), test AS (FROM usable WHERE fold = 'test'), train AS (
    FROM (FROM usable WHERE fold = 'train') ANTI JOIN test USING (user_id, product_id)
)
FROM train UNION ALL
FROM test WHERE user_id IN (SELECT user_id FROM train) AND product_id IN (SELECT product_id FROM train)
"""
