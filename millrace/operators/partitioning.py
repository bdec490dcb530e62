"""Partitioning helpers for cases where Spark's defaults give too little parallelism."""

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import is_local
from millrace.storage.scratch import checkpoint

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_MIN_PARTITION_ROWS = 1000
_MAX_PARTITION_ROWS = 250_000
_SMALL_TASK_COUNT = 8

# Per session: the original setting, followed by the overrides of active ``shuffle_width`` contexts.
_shuffle_partition_settings: dict[SparkSession, list[int | str | None]] = {}
_shuffle_partition_lock = threading.Lock()


def get_parallelism(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core.

    In local mode, an unset value defaults to the core count instead of Spark's default of 200.
    """
    sc = spark.sparkContext
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        return sc.defaultParallelism
    return max(sc.defaultParallelism, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))


@contextmanager
def shuffle_width(spark: SparkSession, tasks: int | None = None) -> Iterator[int]:
    """Temporarily set the session's shuffle partition count to ``tasks``.

    Falls back to the configured value, then to ``get_parallelism``. Contexts of concurrent jobs may
    exit in any order. The last one to exit restores the original setting.
    """
    with _shuffle_partition_lock:
        settings = _shuffle_partition_settings.setdefault(
            spark, [spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)]
        )
        n_partitions = int(tasks or settings[-1] or get_parallelism(spark))
        settings.append(n_partitions)
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, n_partitions)
    try:
        yield n_partitions
    finally:
        with _shuffle_partition_lock:
            del settings[settings.index(n_partitions, 1)]
            if settings[-1] is None:
                spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)
            else:
                spark.conf.set(_SHUFFLE_PARTITIONS_KEY, settings[-1])
            if len(settings) == 1:
                del _shuffle_partition_settings[spark]


def choose_task_count(
    spark: SparkSession, n_items: int, min_task_items: int, max_task_items: int
) -> int:
    """Return a task count of one per core, clamped so that tasks are neither too small nor too large."""
    min_tasks = math.ceil(n_items / max_task_items)
    max_tasks = math.ceil(n_items / min_task_items)
    return max(min_tasks, min(spark.sparkContext.defaultParallelism, max_tasks))


def salt(*columns: str) -> Column:
    """Return a salt that spreads the rows of a hot key, even if they are equal in all ``columns``.

    Only duplicates within the same input partition share a salt. Unlike a random number or a row
    counter, it is independent of row order, so a retried task sends each row to the same partition.
    """
    return F.xxhash64(F.spark_partition_id(), *columns)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of only a few files across all cores before expensive per-row work.

    An input that already has more partitions than cores is returned unchanged. Otherwise it is
    repartitioned and checkpointed, because Spark cannot retry a lost task that sampled rows directly
    from a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() > n_cores
        else checkpoint(df.repartition(n_cores))
    )


def repartition_by_id(
    df: DataFrame, id_columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition, sort and checkpoint so that partitioning and row order depend only on IDs and ``n_rows``.

    This makes an estimator's seeded per-task sampling reproducible across file layouts and clusters.
    """
    n_tasks = max(
        math.ceil(n_rows / _MAX_PARTITION_ROWS),
        min(_SMALL_TASK_COUNT, 1 + n_rows // _MIN_PARTITION_ROWS),
    )
    return checkpoint(
        df.repartition(n_tasks, *id_columns).sortWithinPartitions(*id_columns)
    )
