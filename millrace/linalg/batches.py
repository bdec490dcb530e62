"""Utilities for applying NumPy to Arrow batches of vectors and reducing the results across partitions."""

import math
import pickle
from collections.abc import Callable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

T = TypeVar("T")

# Maximum number of partition summaries that any one process receives.
FAN_IN = 32


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a float64 matrix with one row per list."""
    lists = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        lists.flatten()
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(lists), -1)
    )


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def add_pairwise(left: tuple, right: tuple) -> tuple:
    return tuple(a + b for a, b in zip(left, right))


def reduce_batches(
    rows: DataFrame,
    summarize: Callable[[pa.RecordBatch], T],
    merge: Callable[[T, T], T],
) -> T | None:
    """Summarize each batch, merge within each partition, then tree-aggregate across partitions.

    A summary consists of NumPy arrays, numbers and tuples, and its size must not depend on the
    row count. Returns None if the input is empty.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (summarize(batch) for batch in batches if batch.num_rows)
        first = next(summaries, None)
        if first is not None:
            yield pa.record_batch(
                {"summary": [pickle.dumps(reduce(merge, summaries, first))]}
            )

    summaries_df = rows.mapInArrow(summarize_partition, "summary binary")
    n_partitions = summaries_df.rdd.getNumPartitions()
    if n_partitions <= FAN_IN:
        summaries = [
            pickle.loads(summary.as_buffer())
            for summary in summaries_df.toArrow()["summary"]
        ]
        return reduce(merge, summaries) if summaries else None

    def merge_optional(left: T | None, right: T | None) -> T | None:
        if left is None or right is None:
            return right if left is None else left
        return merge(left, right)

    depth = math.ceil(math.log(n_partitions, FAN_IN))
    summaries_rdd = summaries_df.rdd.map(lambda row: pickle.loads(row.summary))
    return summaries_rdd.treeAggregate(None, merge_optional, merge_optional, depth)
