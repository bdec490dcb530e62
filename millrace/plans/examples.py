"""Helpers for reading valid rows from the ``points`` table and for writing and evaluating predictions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import is_finite, is_finite_vector
from millrace.learning import metrics
from millrace.sources.tables import read_table
from millrace.storage.warehouse import Warehouse

N_FEATURES = 16
# Cardinality of each categorical feature in ``categories``.
CATEGORY_ARITIES = (2,) * 8 + (20,) * 8
# Number of classes per label column; 0 denotes a regression target.
LABEL_CLASSES = {"binary_label": 2, "class_label": 5, "response": 0}


def has_valid_label(label: str) -> Column:
    n_classes = LABEL_CLASSES[label]
    return (
        F.col(label).isin(*range(n_classes)) if n_classes else is_finite(F.col(label))
    )


def has_valid_codes(n_features: int) -> Column:
    """Check that the first ``n_features`` codes in ``categories`` are in range for their cardinalities."""
    arities = enumerate(CATEGORY_ARITIES[:n_features])
    return F.expr(
        " AND ".join(f"get(categories, {i}) BETWEEN 0 AND {n - 1}" for i, n in arities)
    )


def read_finite_points(
    spark: SparkSession, data_dir: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Read the points that have exactly ``n_features`` features, all finite."""
    return read_table(spark, data_dir, "points").filter(
        is_finite_vector(F.col("features"), n_features)
    )


def read_labeled_points(
    spark: SparkSession, data_dir: str, label: str, n_features: int = N_FEATURES
) -> DataFrame:
    return read_finite_points(spark, data_dir, n_features).filter(
        has_valid_label(label)
    )


def build_evaluation_metric(
    prediction: Column, label: str, is_class: bool, prefix: str = ""
) -> dict[str, Column]:
    """Return a metric keyed by name: accuracy in percent for classification, or RMSE for regression."""
    if is_class:
        return {f"{prefix}accuracy": metrics.accuracy(prediction, F.col(label))}
    return {f"{prefix}rmse": metrics.rmse(prediction, F.col(label))}


def write_and_evaluate_predictions(
    warehouse: Warehouse,
    table_name: str,
    predictions: DataFrame,
    label: str,
    is_class: bool,
) -> DataFrame:
    """Overwrite a predictions table and report evaluation metrics for the train and test folds."""
    saved_df = warehouse.replace(table_name, predictions)
    metrics_df = metrics.compute_fold_metrics(
        saved_df, **build_evaluation_metric(F.col("prediction"), label, is_class)
    )
    warehouse.report(f"{table_name}_quality", metrics_df)
    return saved_df


def empty_predictions(examples: DataFrame, *columns: str) -> DataFrame:
    """Return an empty DataFrame with the prediction columns added, for when no model could be trained."""
    return examples.limit(0).withColumns(
        dict.fromkeys(columns, F.lit(None).cast("double"))
    )
