"""SVD and PCA of a tall-and-skinny matrix stored as a vector column."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.linalg.batches import as_lists, as_matrix
from millrace.linalg.moments import MAX_SQUARE_WIDTH, moments, triangular_factor
from millrace.options import require_positive

NEGLIGIBLE_SINGULAR_VALUE = 1e-6


class Axes(NamedTuple):
    """Unit ``vectors``, one per row, sorted by descending ``values``."""

    values: np.ndarray
    vectors: np.ndarray


def _normalize_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip each vector so its largest-magnitude entry is positive, using the first if tied within rounding error."""
    magnitudes = np.abs(vectors)
    max_indices = np.argmax(
        magnitudes >= magnitudes.max(axis=1, keepdims=True) * (1 - 1e-12), axis=1
    )
    return vectors * np.sign(np.take_along_axis(vectors, max_indices[:, None], axis=1))


def singular_axes(
    df: DataFrame, vector_col: str, k: int, max_width: int = MAX_SQUARE_WIDTH
) -> Axes | None:
    """Compute the top ``k`` non-negligible singular values and their right singular vectors.

    The left singular vectors are ``project(df, vector_col, axes.vectors / axes.values[:, None], output_col)``.
    """
    require_positive(k=k)
    r_factor = triangular_factor(df, vector_col, max_width)
    if r_factor is None or not r_factor.any():
        return None
    _, values, vectors = np.linalg.svd(r_factor, full_matrices=False)
    n_components = min(
        k, np.count_nonzero(values > NEGLIGIBLE_SINGULAR_VALUE * values[0])
    )
    return Axes(values[:n_components], _normalize_signs(vectors[:n_components]))


def principal_axes(
    df: DataFrame, vector_col: str, k: int, max_width: int = MAX_SQUARE_WIDTH
) -> Axes | None:
    """Compute the top ``k`` principal components and their explained variance ratios."""
    require_positive(k=k)
    summary = moments(df, vector_col, max_width)
    if summary is None or not summary.scatter.any():
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(summary.scatter)
    variance_ratios = np.maximum(eigenvalues[::-1][:k], 0) / summary.scatter.trace()
    return Axes(variance_ratios, _normalize_signs(eigenvectors.T[::-1][:k]))


def project(
    df: DataFrame, vector_col: str, directions: np.ndarray, output_col: str
) -> DataFrame:
    """Add a column of each vector's dot products with the rows of ``directions``. Vectors are not centred."""
    directions_bc = df.sparkSession.sparkContext.broadcast(directions)

    @F.arrow_udf("array<double>")
    def compute_dot_products(vectors: pa.Array) -> pa.Array:
        return as_lists(as_matrix(vectors) @ directions_bc.value.T)

    return df.withColumn(output_col, compute_dot_products(vector_col))
