"""Row id and feature vector helpers shared by the generators."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import MAX_UNROLLED_WIDTH, array_of
from millrace.options import require_positive

_DRAWS_PER_TASK = 20_000_000
_FEATURES_PER_CHUNK = 12


def row_ids(
    spark: SparkSession, n_rows: int, draws_per_row: int, partitions: int | None = None
) -> DataFrame:
    """Generate ``row_id`` from 0 to ``n_rows - 1``. The default partitioning bounds the work per task."""
    if n_rows < 0:
        raise ValueError(f"cannot generate {n_rows} rows")
    target_partitions = max(
        spark.sparkContext.defaultParallelism, n_rows * draws_per_row // _DRAWS_PER_TASK
    )
    n_partitions = partitions or max(1, min(target_partitions, n_rows))
    return spark.range(0, n_rows, numPartitions=n_partitions).toDF("row_id")


def with_features(
    df: DataFrame, width: int, feature_sql: Callable[[str], str]
) -> DataFrame:
    """Add a ``features`` array column, using ``feature_sql`` to build the SQL for each index.

    Sampling expressions run several times faster compiled than interpreted, but the JVM will not
    compile a method with more than about twenty of them. Both branches keep generated methods short.
    """
    require_positive(width=width)
    if width <= MAX_UNROLLED_WIDTH:
        # One higher-order function makes Spark compile the projection separately, in small methods.
        last_feature = f"transform(array({width - 1}), i -> {feature_sql('i')})"
        return df.withColumn(
            "features", F.expr(f"{array_of(width - 1, feature_sql)} || {last_feature}")
        )

    # The input is already partitioned by row id, so regrouping the chunks needs no shuffle.
    chunk = array_of(
        _FEATURES_PER_CHUNK, lambda i: feature_sql(f"least(start + {i}, {width - 1})")
    )
    merged_chunks = "flatten(sort_array(collect_list(struct(start, piece))).piece)"
    return (
        df.withColumn(
            "start", F.expr(f"explode(sequence(0, {width - 1}, {_FEATURES_PER_CHUNK}))")
        )
        .withColumn("piece", F.expr(chunk))
        .groupBy(*df.columns)
        .agg(F.expr(f"slice({merged_chunks}, 1, {width})").alias("features"))
    )
