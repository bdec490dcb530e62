"""Linear models trained with a fixed number of full-batch gradient descent steps.

MLlib supports these only on RDDs of Python objects, one model at a time. Here each pass over the
cached examples updates the models for all penalties, and squared loss needs only one pass in total.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.learning.linear import PENALTIES, LinearModel
from millrace.linalg.batches import add_pairwise, as_matrix, reduce_batches
from millrace.linalg.moments import moments
from millrace.operators.caching import cached
from millrace.options import require_choice

# Derivative of each loss with respect to the margin. Class labels are 0 or 1.
LOSSES = {
    "squared": lambda margin, label: margin - label,
    "logistic": lambda margin, label: (1 + np.tanh(margin / 2)) / 2 - label,
    "hinge": lambda margin, label: np.where(
        (2 * label - 1) * margin < 1, 1 - 2 * label, 0
    ),
}

# Above this width, computing the second-moment matrix costs more than the passes it saves.
_MAX_MOMENT_WIDTH = 1024

# Maps a weight matrix to a matrix of mean gradients, each with one column per model.
Gradient = Callable[[np.ndarray], np.ndarray]


def _distributed_gradient(rows: DataFrame, loss: str) -> Gradient:
    loss_derivative = LOSSES[loss]

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        def sum_batch_gradients(batch: pa.RecordBatch) -> tuple:
            matrix = as_matrix(batch[0])
            features, labels = matrix[:, :-1], matrix[:, -1:]
            return len(matrix), features.T @ loss_derivative(features @ weights, labels)

        n_rows, gradient_sum = reduce_batches(rows, sum_batch_gradients, add_pairwise)
        return gradient_sum / n_rows

    return compute_gradient


def _squared_loss_gradient(rows: DataFrame) -> Gradient:
    """Build the squared-loss gradient function, which needs only the second moments of the data."""
    stats = moments(rows, "row")
    second_moments = stats.scatter / stats.n_rows + np.outer(stats.mean, stats.mean)
    return lambda weights: second_moments[:-1, :-1] @ weights - second_moments[:-1, -1:]


@dataclass(frozen=True)
class GradientDescent:
    """Full-batch gradient descent with a learning rate of ``step_size / sqrt(t)`` at step t.

    'l2' applies weight decay before each step, and 'l1' applies soft thresholding after it. The
    intercept is initialized to 1 and regularized like the other weights, which are initialized to 0.
    """

    loss: str
    penalties: Sequence[str] = PENALTIES
    strength: float = 0.1
    step_size: float = 0.001
    steps: int = 20
    intercept: bool = False

    def __post_init__(self) -> None:
        require_choice("loss", self.loss, LOSSES)
        for penalty in self.penalties:
            require_choice("penalty", penalty, PENALTIES)

    def fit(self, train: DataFrame, label: str) -> dict[str, LinearModel]:
        """Fit one model per penalty on the array column ``features``. Return an empty dict for empty input."""
        intercept_sql = "1D, " if self.intercept else ""
        rows = train.selectExpr(f"features || array({intercept_sql}{label}) AS row")
        first_row = rows.select(F.size("row")).first()
        if first_row is None:
            return {}

        width = first_row[0] - 1
        if self.loss == "squared" and width <= _MAX_MOMENT_WIDTH:
            weights = self._descend(_squared_loss_gradient(rows), width)
        else:
            with cached(rows):
                weights = self._descend(_distributed_gradient(rows, self.loss), width)
        return {
            penalty: (
                LinearModel(coefs[:-1], coefs[-1])
                if self.intercept
                else LinearModel(coefs)
            )
            for penalty, coefs in zip(self.penalties, weights.T)
        }

    def _descend(self, gradient_fn: Gradient, width: int) -> np.ndarray:
        weights = np.zeros((width, len(self.penalties)))
        if self.intercept:
            weights[-1] = 1
        l1, l2 = (
            self.strength * (np.array(self.penalties) == name) for name in ("l1", "l2")
        )
        for step in range(1, self.steps + 1):
            learning_rate = self.step_size / math.sqrt(step)
            updated = weights * (1 - learning_rate * l2) - learning_rate * gradient_fn(
                weights
            )
            weights = updated - np.clip(
                updated, -learning_rate * l1, learning_rate * l1
            )
        return weights
