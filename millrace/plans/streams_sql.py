"""DuckDB reference queries for the final results of the streaming jobs."""

from millrace.plans.keyvalue_sql import TYPED_RECORDS
from millrace.plans.parsing_sql import integer


def _floor_to_even_second(time_col: str) -> str:
    return f"floor(epoch_us({time_col}) / 2e6) * 2"


def _sliding_windows_sql(time_col: str) -> str:
    return f"""(
    SELECT *, to_timestamp({_floor_to_even_second(time_col)} - back) AS window_start,
           to_timestamp({_floor_to_even_second(time_col)} - back + 10) AS window_end
    FROM ({TYPED_RECORDS}), range(0, 10, 2) AS t(back) WHERE {time_col} IS NOT NULL)"""


RUNNING_SUMS = f"""
SELECT rec_key, try_cast(sum(value) AS BIGINT) AS total
FROM (SELECT rec_key, {integer("rec_value", "BIGINT")} AS value FROM kv_records)
WHERE value IS NOT NULL GROUP BY ALL
"""

WINDOW_VALUES = f"""
SELECT window_start, window_end, rec_key, count(*) AS n_values,
       list(rec_value ORDER BY arrived_at, record_id) AS rec_values
FROM {_sliding_windows_sql("arrived_at")} WHERE rec_value IS NOT NULL GROUP BY ALL
"""

WINDOW_JOINED_VALUES = f"""
SELECT window_start, window_end, rec_key,
       string_agg(rec_value, '' ORDER BY arrived_at, record_id) AS joined_values
FROM {_sliding_windows_sql("arrived_at")} WHERE rec_value IS NOT NULL GROUP BY ALL
"""

WINDOW_SUMS, WINDOW_SUMS_BY_EVENT_TIME = (f"""
SELECT window_start, window_end, rec_key, count(*) AS n_values, sum(int_value)::BIGINT AS total
FROM {_sliding_windows_sql(time_col)} WHERE int_value IS NOT NULL GROUP BY ALL
""" for time_col in ("arrived_at", "event_time"))

BATCH_COUNTS = f"""
SELECT *, (sum(key_rows) OVER (PARTITION BY batch_start))::BIGINT AS batch_rows
FROM (SELECT to_timestamp({_floor_to_even_second("arrived_at")}) AS batch_start, rec_key, count(*) AS key_rows
      FROM kv_records GROUP BY ALL)
"""
