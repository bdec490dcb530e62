"""Naive Bayes, trained in a single aggregation and scored with native column expressions."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import array_sql, weighted_sum
from millrace.options import require_choice, require_positive

MODEL_TYPES = ("multinomial", "bernoulli")
MAX_PARAMETERS = 1_000_000
# Scores within this tolerance count as a tie, to allow for floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-12


class NaiveBayes(NamedTuple):
    """A fitted model. The log score of ``classes[c]`` is ``weights[c] @ features + offsets[c]``."""

    classes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def score(self, df: DataFrame, positive_label: float = 1.0) -> DataFrame:
        """Add ``prediction`` and the ``probability`` of ``positive_label``. Ties go to the lowest class."""
        scores = {
            f"_score_{class_index}": weighted_sum("features", weights) + float(offset)
            for class_index, (weights, offset) in enumerate(
                zip(self.weights, self.offsets)
            )
        }
        unnormalized_probs = {
            label: F.exp(F.col(name) - F.col("_best"))
            for label, name in zip(self.classes, scores)
        }
        is_best = F.array(
            *(F.col(name) >= F.col("_best") - _ROUNDING_TOLERANCE for name in scores)
        )
        best_position = F.array_position(is_best, True).cast("int")
        return (
            df.withColumns(scores)
            .withColumn("_best", F.array_max(F.array(*scores)))
            .withColumn(
                "prediction",
                F.element_at(F.expr(array_sql(self.classes)), best_position),
            )
            .withColumn(
                "probability",
                unnormalized_probs.get(positive_label, F.lit(0.0))
                / sum(unnormalized_probs.values()),
            )
            .drop("_best", *scores)
        )


def fit_naive_bayes(
    train_df: DataFrame,
    label_col: str,
    model_type: str = "multinomial",
    smoothing: float = 1.0,
    max_parameters: int = MAX_PARAMETERS,
) -> NaiveBayes | None:
    """Fit a model on non-negative ``features`` (binary for 'bernoulli'). Return None for empty input."""
    require_choice("model type", model_type, MODEL_TYPES)
    require_positive(smoothing=smoothing)
    value = F.col("value")
    is_valid = value.isin(0, 1) if model_type == "bernoulli" else value >= 0
    feature_stats = sorted(
        train_df.select(label_col, F.posexplode("features").alias("position", "value"))
        .groupBy(label_col, "position")
        .agg(F.count("*"), F.sum(value), F.count_if(~is_valid))
        .take(max_parameters + 1)
    )
    if not feature_stats:
        return None
    if len(feature_stats) > max_parameters:
        raise ValueError(
            f"classes times features exceed max_parameters, which is {max_parameters}"
        )
    width = feature_stats[-1].position + 1
    labels, _, row_counts, sums, invalid_counts = np.array(
        feature_stats, float
    ).T.reshape(5, -1, width)
    if invalid_counts.any():
        raise ValueError(
            f"{int(invalid_counts.sum())} feature values do not suit a {model_type} model"
        )

    class_counts = row_counts[:, 0] + smoothing
    log_priors = np.log(class_counts / class_counts.sum())
    smoothed_sums = sums + smoothing
    if model_type == "multinomial":
        return NaiveBayes(
            labels[:, 0],
            np.log(smoothed_sums / smoothed_sums.sum(1, keepdims=True)),
            log_priors,
        )
    feature_probs = smoothed_sums / (row_counts + 2 * smoothing)
    log_absent_probs = np.log1p(-feature_probs)
    return NaiveBayes(
        labels[:, 0],
        np.log(feature_probs) - log_absent_probs,
        log_priors + log_absent_probs.sum(1),
    )
