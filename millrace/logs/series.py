"""Writers for log series partitioned by run, host and job."""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from millrace.logs.files import MONITOR_KEYS
from millrace.operators.partitioning import get_parallelism
from millrace.storage.scratch import checkpoint
from millrace.storage.warehouse import Warehouse

_ROWS_PER_FILE = 100_000
# Escaping can triple a name's length, and most file systems limit names to 255 bytes.
_MAX_LABEL_BYTES = 80


def get_sort_columns(series: DataFrame) -> list[str]:
    """Return the series' key columns followed by its ordering column."""
    keys = (key for key in MONITOR_KEYS if key in series.columns)
    return [*keys, "tick" if "tick" in series.columns else "line_no"]


def _safe_partition_value(column: str) -> Column:
    """Return the column's value, or its SHA-1 digest if it is too long for a directory name."""
    return F.when(F.octet_length(column) <= _MAX_LABEL_BYTES, F.col(column)).otherwise(
        F.sha1(column)
    )


def build_partitioned_writer(series: DataFrame) -> DataFrameWriter:
    """Build a writer that overwrites its target with one partition per series, such as ``host_label=w1``.

    The run, host and job are also stored as data columns so they round-trip exactly. Each series is
    written as one sorted file, except that very long series are split by range across several tasks.
    """
    *keys, order_column = get_sort_columns(series)
    partition_columns = {f"{key}_label": _safe_partition_value(key) for key in keys}
    return (
        series.repartition(
            get_parallelism(series.sparkSession),
            *keys,
            F.expr(f"{order_column} div {_ROWS_PER_FILE}"),
        )
        .withColumns(partition_columns)
        .sortWithinPartitions(*partition_columns, order_column)
        .write.mode("overwrite")
        .partitionBy(*partition_columns)
    )


def write_series(warehouse: Warehouse, table_name: str, series: DataFrame) -> DataFrame:
    """Overwrite a table with one partition per series. Return the checkpointed rows to avoid partition discovery."""
    series = checkpoint(series)
    build_partitioned_writer(series).parquet(warehouse.path(table_name))
    return series
