"""Full-covariance Gaussian mixture model fitted with expectation maximization (EM).

MLlib's implementation uses raw densities, which underflow in high dimensions, and fails when a
component collapses onto duplicates of one point. This one uses log densities and a variance
floor. Each iteration is a single pass in which the tasks sum the components' moments.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.learning.centres import fit_kmeans, with_nearest_centre
from millrace.linalg.batches import add_pairwise, as_matrix, reduce_batches
from millrace.operators.caching import cached
from millrace.operators.partitioning import repartition_small_scan
from millrace.options import require_positive

VARIANCE_FLOOR = 1e-6
# Covariances are broadcast to every task and returned by each, so cap them at 32 MB.
MAX_COVARIANCE_VALUES = 1 << 22
_KMEANS_INIT_ITERATIONS = 5


class GaussianMixture(NamedTuple):
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray


def _init_mixture(
    points: DataFrame, id_column: str, k: int, seed: int
) -> GaussianMixture:
    """Initialize equal spherical components at the k-means centres of all points, repeating centres if too few."""
    centres = fit_kmeans(points, k, _KMEANS_INIT_ITERATIONS, seed)
    distance = F.col("centre_distance")
    mean_sq_distance = (
        with_nearest_centre(points, id_column, centres)
        .agg(F.avg(distance * distance))
        .first()[0]
    )
    means = as_matrix(centres.toArrow()["centre"])
    width = means.shape[1]
    covariances = np.tile(np.eye(width) * mean_sq_distance / width, (k, 1, 1))
    return GaussianMixture(np.full(k, 1 / k), np.resize(means, (k, width)), covariances)


def _weighted_moments(
    points: np.ndarray,
    means: np.ndarray,
    whitening_matrices: np.ndarray,
    log_coefs: np.ndarray,
) -> tuple:
    """Return the log-likelihood and each component's responsibility-weighted moments about its mean."""
    whitened = (
        (points - mean) @ matrix for mean, matrix in zip(means, whitening_matrices)
    )
    log_densities = (
        log_coefs[:, None] - np.array([np.vecdot(z, z) for z in whitened]) / 2
    )
    max_log_densities = log_densities.max(axis=0)
    responsibilities = np.exp(log_densities - max_log_densities)
    totals = responsibilities.sum(axis=0)
    responsibilities /= totals

    first_moments, second_moments = [], []
    for mean, responsibility in zip(means, responsibilities):
        deviations = points - mean
        first_moments.append(responsibility @ deviations)
        second_moments.append((deviations.T * responsibility) @ deviations)
    return (
        (max_log_densities + np.log(totals)).sum(),
        responsibilities.sum(axis=1),
        np.array(first_moments),
        np.array(second_moments),
    )


def _run_em_step(
    points: DataFrame, mixture: GaussianMixture
) -> tuple[GaussianMixture, float]:
    """Return the updated mixture and the input mixture's mean log-likelihood, up to a constant."""
    variances, eigenvectors = np.linalg.eigh(mixture.covariances)
    variances = np.maximum(variances, 0) + VARIANCE_FLOOR
    log_weights = np.log(np.maximum(mixture.weights, np.finfo(float).tiny))
    broadcast_params = points.sparkSession.sparkContext.broadcast(
        (
            mixture.means,
            eigenvectors / np.sqrt(variances)[:, None],
            log_weights - np.log(variances).sum(1) / 2,
        )
    )
    log_likelihood, soft_counts, first_moments, second_moments = reduce_batches(
        points,
        lambda batch: _weighted_moments(as_matrix(batch[0]), *broadcast_params.value),
        add_pairwise,
    )
    broadcast_params.unpersist()

    divisors = np.maximum(soft_counts, np.finfo(float).eps)[:, None]
    mean_shifts = first_moments / divisors
    covariances = (
        second_moments / divisors[:, None]
        - mean_shifts[:, :, None] * mean_shifts[:, None, :]
    )
    symmetric_covariances = (covariances + covariances.transpose(0, 2, 1)) / 2
    updated = GaussianMixture(
        soft_counts / soft_counts.sum(),
        mixture.means + mean_shifts,
        symmetric_covariances,
    )
    return updated, log_likelihood / soft_counts.sum()


def fit_gaussian_mixture(
    points: DataFrame,
    id_column: str,
    k: int = 20,
    max_iterations: int = 20,
    tolerance: float = 1e-3,
    seed: int = 5,
    max_covariance_values: int = MAX_COVARIANCE_VALUES,
) -> GaussianMixture | None:
    """Fit ``k`` Gaussians to all ``features``, or return None for fewer than ``k`` points.

    Training stops early once the mean log-likelihood improves by less than ``tolerance``. Increase
    ``max_covariance_values`` if there is enough memory for a larger model.
    """
    require_positive(k=k, max_iterations=max_iterations)
    with cached(
        repartition_small_scan(points.select("features", id_column))
    ) as vectors:
        n_points, width = vectors.agg(F.count("*"), F.max(F.size("features"))).first()
        if n_points < k:
            return None
        if k * width**2 > max_covariance_values:
            raise ValueError(f"{k * width**2} covariances exceed max_covariance_values")
        mixture, prev_log_likelihood = (
            _init_mixture(vectors, id_column, k, seed),
            -np.inf,
        )
        for _ in range(max_iterations):
            mixture, log_likelihood = _run_em_step(vectors, mixture)
            if log_likelihood - prev_log_likelihood < tolerance:
                break
            prev_log_likelihood = log_likelihood
    return mixture
