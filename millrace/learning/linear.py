"""Linear and logistic regression fitted to convergence. Examples have an array column ``features``."""

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import array_of, array_sql, weighted_sum
from millrace.linalg.moments import MAX_SQUARE_WIDTH, triangular_factor
from millrace.options import require_choice, require_fraction

PENALTIES = ("none", "l1", "l2")
_TOLERANCE = 1e-7


class LinearModel(NamedTuple):
    weights: np.ndarray
    intercept: float | None = None

    def margin(self) -> Column:
        """Return the predicted response, or the log-odds of label 1 for a logistic model."""
        return weighted_sum("features", self.weights) + float(self.intercept or 0)

    def label(self) -> Column:
        return (self.margin() > 0).cast("double")

    def numbered_weights(self) -> list[tuple[int, float]]:
        """Return ``(index, weight)`` pairs, with features indexed from 1 and the intercept, if any, at 0."""
        indexed = list(enumerate(self.weights.tolist(), 1))
        return (
            indexed
            if self.intercept is None
            else [(0, float(self.intercept)), *indexed]
        )


def _elastic_net_params(penalty: str | float, strength: float) -> dict[str, float]:
    """Build MLlib regularization params. ``penalty`` is 'none', 'l1', 'l2', or an elastic net L1 ratio."""
    if isinstance(penalty, str):
        require_choice("penalty", penalty, PENALTIES)
        strength = 0.0 if penalty == "none" else strength
        penalty = float(penalty == "l1")
    require_fraction(l1_share=penalty)
    return {"regParam": strength, "elasticNetParam": penalty}


def fit_linear_regression(
    train: DataFrame,
    label: str,
    penalty: str | float,
    strength: float,
    max_iterations: int = 20,
) -> LinearModel | None:
    """Minimize squared loss with an intercept, regularizing the standardized weights. Return None for empty input."""
    reg_params = _elastic_net_params(penalty, strength)
    reference_row = train.select(label, "features").first()
    if reference_row is None:
        return None
    # The solver uses raw sums of squares. Subtracting a reference row avoids catastrophic
    # cancellation from large offsets, and turns a constant column into exact zeros.
    origin_sql = array_sql(reference_row.features)
    shifted_sql = array_of(
        len(reference_row.features), lambda i: f"features[{i}] - {origin_sql}[{i}]"
    )
    model = LinearRegression(maxIter=max_iterations, tol=_TOLERANCE, **reg_params).fit(
        train.select(
            (F.col(label) - reference_row[label]).alias("label"),
            array_to_vector(F.expr(shifted_sql)).alias("features"),
        )
    )
    weights = model.coefficients.toArray()
    return LinearModel(
        weights,
        model.intercept + reference_row[label] - weights @ reference_row.features,
    )


def fit_logistic_regression(
    train: DataFrame,
    label: str,
    penalty: str | float,
    strength: float,
    max_iterations: int = 20,
    intercept: bool = True,
) -> LinearModel | None:
    """Minimize log loss with L-BFGS, regularizing the standardized weights. Return None unless both labels occur."""
    reg_params = _elastic_net_params(penalty, strength)
    min_label, max_label = train.agg(F.min(label), F.max(label)).first()
    if min_label == max_label:
        return None
    model = LogisticRegression(
        labelCol=label,
        maxIter=max_iterations,
        tol=_TOLERANCE,
        fitIntercept=intercept,
        **reg_params,
    ).fit(train.select(label, array_to_vector("features").alias("features")))
    return LinearModel(
        model.coefficients.toArray(), model.intercept if intercept else None
    )


def fit_least_squares(
    train: DataFrame, label: str, max_width: int = MAX_SQUARE_WIDTH
) -> LinearModel | None:
    """Fit ordinary least squares with an intercept in one pass, returning the minimum-norm weights."""
    factor = triangular_factor(
        train, F.expr(f"array(1D) || features || array({label})"), max_width
    )
    if factor is None:
        return None
    # With the constant column first, the top row gives the means and the remaining submatrix is centred.
    means = factor[0, 1:] / factor[0, 0]
    centred = factor[1:, 1:]
    u, singular_values, vt = np.linalg.svd(centred[:, :-1], full_matrices=False)
    is_nonzero = (
        singular_values
        > np.linalg.norm(factor[:, :-1]) * len(means) * np.finfo(float).eps * 10
    )
    weights = vt[is_nonzero].T @ (
        u[:, is_nonzero].T @ centred[:, -1] / singular_values[is_nonzero]
    )
    return LinearModel(weights, means[-1] - weights @ means[:-1])
