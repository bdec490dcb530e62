"""Model evaluation metrics, as aggregate expressions that work with any grouping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def accuracy(prediction: Column, label: Column) -> Column:
    """Return the percentage (0 to 100) of predictions that exactly match the label."""
    return 100 * F.avg((prediction == label).cast("double"))


def root_mean_square(value: Column) -> Column:
    return F.sqrt(F.avg(value * value))


def rmse(prediction: Column, label: Column) -> Column:
    return root_mean_square(prediction - label)


def compute_fold_metrics(
    predictions: DataFrame, **metrics: Column
) -> dict[str, dict[str, float]]:
    """Compute ``n_rows`` and each metric for the 'train' and 'test' folds, omitting empty folds."""
    fold_metrics = (
        predictions.filter(F.col("fold").isin("train", "test"))
        .groupBy("fold")
        .agg(
            F.count("*").alias("n_rows"),
            *(m.alias(name) for name, m in metrics.items())
        )
    )
    return {
        row.fold: {name: row[name] for name in ("n_rows", *metrics)}
        for row in fold_metrics.collect()
    }
