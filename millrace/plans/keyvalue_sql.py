"""DuckDB SQL for the results of the key-value jobs."""

from millrace.plans.parsing_sql import integer

TYPED_RECORDS = f"""
SELECT *, {integer("rec_key")} AS int_key, {integer("rec_value")} AS int_value FROM kv_records
"""

SUMS_BY_KEY = f"SELECT rec_key, sum(int_value)::BIGINT AS total FROM ({TYPED_RECORDS}) GROUP BY ALL"

TEXT_PAIRS = "SELECT rec_key, rec_value FROM kv_records"

INTEGER_PAIRS = f"""
SELECT int_key, int_value FROM ({TYPED_RECORDS}) WHERE int_key IS NOT NULL AND int_value IS NOT NULL
"""

SUMS_BY_INTEGER_KEY = f"SELECT int_key, sum(int_value)::BIGINT AS total FROM ({INTEGER_PAIRS}) GROUP BY ALL"

GROUP_SIZES_AND_SUMS = f"""
SELECT rec_key, count(*) AS n_values, sum(int_value)::BIGINT AS total FROM ({TYPED_RECORDS})
WHERE int_value IS NOT NULL GROUP BY ALL
"""

COUNTS_BY_STORAGE_LEVEL = """
SELECT unnest(['memory', 'disk']) AS storage_level, (SELECT count(*) FROM kv_records) AS n_rows
"""

ODD_COUNTS = f"""
SELECT count(*) FILTER (int_key % 2 <> 0) AS odd_keys,
       count(*) FILTER (int_value % 2 <> 0) AS odd_values
FROM ({TYPED_RECORDS})
"""

STORED_PAIRS = rf"""
SELECT rec_key, rec_value, int_key, int_value FROM ({TYPED_RECORDS})
WHERE NOT regexp_matches(rec_key || rec_value, '[\t\r\n]')
"""

_DISTINCT_COUNTS = """
count(*) AS n_rows, count(DISTINCT rec_key) AS distinct_keys, count(DISTINCT rec_value) AS distinct_values,
count(DISTINCT (rec_key, rec_value)) FILTER (rec_key || rec_value IS NOT NULL) AS distinct_pairs
"""

DISTINCT_COUNTS_BY_STREAM = (
    f"SELECT stream_no, {_DISTINCT_COUNTS} FROM kv_records GROUP BY stream_no"
)

PROFILE = f"""
SELECT {_DISTINCT_COUNTS},
       min(length(rec_key))::INT AS min_key_length, max(length(rec_key))::INT AS max_key_length,
       min(length(rec_value))::INT AS min_value_length,
       max(length(rec_value))::INT AS max_value_length
FROM kv_records
"""

ENCODED_IDS = """
SELECT DISTINCT record_id, printf('%010d', record_id) AS padded_id,
       left(sha256(record_id::VARCHAR), 10) AS hashed_id
FROM kv_records
"""
