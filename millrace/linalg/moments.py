"""Single-pass summaries of a tall-and-skinny matrix. Summary size depends only on the column count."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from millrace.linalg.batches import as_matrix, reduce_batches

# A square summary matrix of this width takes 128 MB. Increase ``max_width`` if tasks have enough memory.
MAX_SQUARE_WIDTH = 4096


class Moments(NamedTuple):
    """Row count, mean and scatter matrix (the sum of outer products of the mean-centred rows)."""

    n_rows: int
    mean: np.ndarray
    scatter: np.ndarray


def _to_checked_matrix(batch: pa.RecordBatch, max_width: int) -> np.ndarray:
    matrix = as_matrix(batch[0])
    if matrix.shape[1] > max_width:
        raise ValueError(
            f"{matrix.shape[1]} columns exceed max_width, which is {max_width}"
        )
    return matrix


def _batch_moments(matrix: np.ndarray) -> tuple:
    # Shift by the first row so that a constant column's scatter is exactly 0.
    deviations = matrix - matrix[0]
    offset = deviations.mean(axis=0)
    deviations -= offset
    return len(matrix), matrix[0] + offset, deviations.T @ deviations


def _merge_moments(left: tuple, right: tuple) -> tuple:
    """Merge moments with the pairwise update of Chan, Golub and LeVeque, which avoids catastrophic cancellation."""
    (n_left, mean_left, scatter_left), (n_right, mean_right, scatter_right) = (
        left,
        right,
    )
    n_rows = n_left + n_right
    delta = mean_right - mean_left
    scatter_between = np.outer(delta, delta) * (n_left * n_right / n_rows)
    return (
        n_rows,
        mean_left + delta * (n_right / n_rows),
        scatter_left + scatter_right + scatter_between,
    )


def moments(
    df: DataFrame, vector_col: str | Column, max_width: int = MAX_SQUARE_WIDTH
) -> Moments | None:
    """Compute the count, mean and scatter matrix of equal-length vectors, or return None if ``df`` is empty."""
    summary = reduce_batches(
        df.select(vector_col).toDF("row"),
        lambda batch: _batch_moments(_to_checked_matrix(batch, max_width)),
        _merge_moments,
    )
    return Moments(*summary) if summary else None


def triangular_factor(
    df: DataFrame, vector_col: str | Column, max_width: int = MAX_SQUARE_WIDTH
) -> np.ndarray | None:
    """Compute the R factor of the QR decomposition by stacking and refactorizing per-batch R factors (TSQR).

    R has the same singular values and right singular vectors as the matrix. Unlike the Gram matrix,
    it does not square the condition number, so small singular values retain their precision.
    """
    return reduce_batches(
        df.select(vector_col).toDF("row"),
        lambda batch: np.linalg.qr(_to_checked_matrix(batch, max_width), mode="r"),
        lambda left, right: np.linalg.qr(np.vstack([left, right]), mode="r"),
    )
