"""Correlation matrices for a column of finite vectors, as ``(i, j, correlation)`` with 1-based indices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import MAX_UNROLLED_WIDTH, array_of
from millrace.linalg.moments import moments
from millrace.operators.joins import size_aware_lookup_join
from millrace.operators.ordering import with_running_total


def pearson(df: DataFrame, vector_col: str, width: int) -> DataFrame:
    """Compute the Pearson correlation matrix in one pass. Entries are null if either feature is constant."""
    summary = moments(df, vector_col, max_width=width)
    scatter = summary.scatter if summary else np.zeros((width, width))
    centered_norms = np.sqrt(scatter.diagonal())
    is_defined = np.outer(centered_norms > 0, centered_norms > 0)
    matrix = np.clip(
        scatter / np.where(is_defined, np.outer(centered_norms, centered_norms), 1),
        -1,
        1,
    )
    np.fill_diagonal(matrix, 1)
    i, j = np.indices(matrix.shape, dtype=np.int32).reshape(2, -1) + 1
    correlation = pa.array(matrix.ravel(), mask=~is_defined.ravel())
    return df.sparkSession.createDataFrame(
        pa.table({"i": i, "j": j, "correlation": correlation})
    )


def rank_vectors(df: DataFrame, id_col: str, vector_col: str, width: int) -> DataFrame:
    """Return a ``ranks`` array per row with each value's exact rank within its feature, averaging ties.

    Only distinct values are sorted, so a heavily repeated value adds just one row to the sort.
    """
    exploded_df = df.select(id_col, F.posexplode(vector_col).alias("position", "value"))
    value_counts = exploded_df.groupBy("position", "value").agg(
        F.count("*").alias("ties")
    )
    # All features share one global ordering, so subtract the row count for each preceding feature.
    ranks = with_running_total(
        value_counts, ["position", "value"], "ties", "through"
    ).selectExpr(
        "position",
        "value",
        f"through - position * {df.count()}L - (ties - 1) / 2 AS rank",
    )
    if width <= MAX_UNROLLED_WIDTH:
        ranks_expr = array_of(
            width, lambda i: f"max(CASE WHEN position = {i} THEN rank END)"
        )
    else:
        ranks_expr = "sort_array(collect_list(struct(position, rank))).rank"
    ranked_df = size_aware_lookup_join(exploded_df, ranks, ["position", "value"])
    return ranked_df.groupBy(id_col).agg(F.expr(ranks_expr).alias("ranks"))


def spearman(df: DataFrame, id_col: str, vector_col: str, width: int) -> DataFrame:
    """Compute the Spearman rank correlation matrix. ``id_col`` must uniquely identify each row."""
    return pearson(rank_vectors(df, id_col, vector_col, width), "ranks", width)
