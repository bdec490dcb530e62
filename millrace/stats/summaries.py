"""Descriptive statistics for vector columns and grouped values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.ordering import with_global_row_number


def summarize_columns(df: DataFrame, vector_col: str) -> DataFrame:
    """Compute count, mean, sample variance, min, max, non-zero count and norms per feature (1-based)."""
    value = F.col("value")
    return (
        df.select(F.posexplode(vector_col).alias("position", "value"))
        .groupBy((F.col("position") + 1).alias("feature_no"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(value).alias("mean_value"),
            F.coalesce(F.var_samp(value), F.lit(0.0)).alias("sample_variance"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.count_if(value != 0).alias("n_nonzero"),
            F.sum(F.abs(value)).alias("norm_l1"),
            F.sqrt(F.sum(value * value)).alias("norm_l2"),
        )
    )


def summarize_distribution(
    df: DataFrame, by: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute ``n``, ``mean``, population ``stddev``, ``min``, exact percentiles and ``max`` per group.

    Column ``p<percent>`` is the value at 0-based index ``floor(percent * n / 100)`` in ascending
    order. All groups share one distributed sort, so no group has to fit in a single task.
    """
    ranked_df = with_global_row_number(
        df.select(*by, value_col), [*by, value_col], "position"
    )
    group_stats = ranked_df.groupBy(*by).agg(
        F.count("*").alias("n"),
        F.avg(value_col).alias("mean"),
        F.stddev_pop(value_col).alias("stddev"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
        F.min("position").alias("start"),
    )
    percentile_positions = group_stats.withColumn(
        "percent", F.explode(F.lit(list(percentiles)))
    ).withColumn("position", F.expr("start + least(percent * n div 100, n - 1)"))
    percentile_aggs = [
        F.max(F.when(F.col("percent") == p, F.col(value_col))).alias(f"p{p}")
        for p in percentiles
    ]
    return (
        percentile_positions.join(ranked_df.select("position", value_col), "position")
        .groupBy(*by, "n", "mean", "stddev", "min")
        .agg(*percentile_aggs, F.max("max").alias("max"))
    )
