"""Jobs that fit linear models and naive Bayes on the train fold of ``points``.

Each writes its train and test metrics to ``<job>_quality.json`` in the output directory.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import array_of
from millrace.learning import linear, metrics
from millrace.learning.bayes import fit_naive_bayes
from millrace.learning.descent import GradientDescent
from millrace.learning.labels import train_fold
from millrace.learning.linear import PENALTIES, LinearModel
from millrace.operators.caching import materialized
from millrace.operators.partitioning import repartition_small_scan
from millrace.plans.examples import (
    LABEL_CLASSES,
    N_FEATURES,
    has_valid_label,
    has_valid_codes,
    read_labeled_points,
    build_evaluation_metric,
    write_and_evaluate_predictions,
    empty_predictions,
)
from millrace.session import run_concurrently, create_small_dataframe
from millrace.sources.tables import read_table
from millrace.storage.warehouse import Warehouse

_N_BINARY_FEATURES = 8

Penalty = str | float


def _evaluate_and_get_weights(
    warehouse: Warehouse,
    job_name: str,
    examples: DataFrame,
    label_col: str,
    models: Mapping[Penalty, LinearModel],
) -> DataFrame:
    """Evaluate all models in one pass, write the metrics report, and return the model weights."""
    is_classification = LABEL_CLASSES[label_col] > 0
    metric_exprs = {}
    for penalty, model in models.items():
        prediction = model.label() if is_classification else model.margin()
        metric_exprs |= build_evaluation_metric(
            prediction, label_col, is_classification, f"{penalty}_"
        )
    warehouse.report(
        f"{job_name}_quality", metrics.compute_fold_metrics(examples, **metric_exprs)
    )
    weights = (
        (str(penalty), *weight)
        for penalty, model in models.items()
        for weight in model.numbered_weights()
    )
    return create_small_dataframe(
        warehouse.spark, weights, "penalty string, feature_no int, weight double"
    )


def _fit_per_penalty(
    fit: Callable[..., LinearModel | None],
    examples: DataFrame,
    label_col: str,
    penalties: Sequence[Penalty],
) -> dict[Penalty, LinearModel]:
    """Fit one model per penalty concurrently, sharing one cached copy of the train fold."""
    with materialized(
        repartition_small_scan(train_fold(examples).select(label_col, "features"))
    ) as train:
        fit_tasks = (
            partial(fit, train.rows, label_col, penalty) for penalty in penalties
        )
        models = run_concurrently(examples.sparkSession, fit_tasks)
    return {penalty: model for penalty, model in zip(penalties, models) if model}


def linear_regression_descent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalties: Sequence[str] = PENALTIES,
    strength: float = 0.1,
    step_size: float = 0.001,
    steps: int = 20,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Fit unregularized, lasso and ridge regression using full-batch gradient descent."""
    examples = read_labeled_points(spark, data_dir, "response", n_features)
    optimizer = GradientDescent(
        "squared", penalties, strength, step_size, steps, intercept=True
    )
    models = optimizer.fit(train_fold(examples), "response")
    warehouse = Warehouse(spark, output_dir)
    return _evaluate_and_get_weights(
        warehouse, "linear_regression_descent", examples, "response", models
    )


def logistic_regression_descent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalties: Sequence[str] = PENALTIES,
    strength: float = 0.1,
    step_size: float = 0.001,
    steps: int = 20,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Fit unregularized, L1 and L2 logistic regression using full-batch gradient descent."""
    examples = read_labeled_points(spark, data_dir, "binary_label", n_features)
    optimizer = GradientDescent("logistic", penalties, strength, step_size, steps)
    models = optimizer.fit(train_fold(examples), "binary_label")
    warehouse = Warehouse(spark, output_dir)
    return _evaluate_and_get_weights(
        warehouse, "logistic_regression_descent", examples, "binary_label", models
    )


def linear_svm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalties: Sequence[str] = PENALTIES,
    strength: float = 0.1,
    step_size: float = 0.001,
    steps: int = 20,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Fit linear SVM classifiers using full-batch gradient descent on the hinge loss."""
    examples = read_labeled_points(spark, data_dir, "binary_label", n_features)
    optimizer = GradientDescent("hinge", penalties, strength, step_size, steps)
    models = optimizer.fit(train_fold(examples), "binary_label")
    return _evaluate_and_get_weights(
        Warehouse(spark, output_dir), "linear_svm", examples, "binary_label", models
    )


def linear_regression_elastic_net(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalties: Sequence[Penalty] = ("l1", "l2"),
    strength: float = 0.01,
    max_iterations: int = 20,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Fit linear regression with an elastic-net penalty: 'l1', 'l2', or a numeric L1 ratio."""
    examples = read_labeled_points(spark, data_dir, "response", n_features)
    fit = partial(
        linear.fit_linear_regression, strength=strength, max_iterations=max_iterations
    )
    models = _fit_per_penalty(fit, examples, "response", penalties)
    warehouse = Warehouse(spark, output_dir)
    return _evaluate_and_get_weights(
        warehouse, "linear_regression_elastic_net", examples, "response", models
    )


def logistic_regression_elastic_net(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalties: Sequence[Penalty] = ("l1", "l2"),
    strength: float = 0.01,
    max_iterations: int = 20,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Fit logistic regression with an elastic-net penalty: 'l1', 'l2', or a numeric L1 ratio."""
    examples = read_labeled_points(spark, data_dir, "binary_label", n_features)
    fit = partial(
        linear.fit_logistic_regression, strength=strength, max_iterations=max_iterations
    )
    models = _fit_per_penalty(fit, examples, "binary_label", penalties)
    warehouse = Warehouse(spark, output_dir)
    return _evaluate_and_get_weights(
        warehouse, "logistic_regression_elastic_net", examples, "binary_label", models
    )


def logistic_regression_ridge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: str = "l2",
    strength: float = 0.1,
    max_iterations: int = 20,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Fit logistic regression without an intercept, using L2, L1 or no regularization."""
    examples = read_labeled_points(spark, data_dir, "binary_label", n_features)
    fit = partial(
        linear.fit_logistic_regression,
        strength=strength,
        max_iterations=max_iterations,
        intercept=False,
    )
    models = _fit_per_penalty(fit, examples, "binary_label", [penalty])
    warehouse = Warehouse(spark, output_dir)
    weights = _evaluate_and_get_weights(
        warehouse, "logistic_regression_ridge", examples, "binary_label", models
    )
    return weights.drop("penalty")


def _read_binary_feature_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid labeled points, using their binary category codes as features."""
    return (
        read_table(spark, data_dir, "points")
        .filter(has_valid_label("binary_label") & has_valid_codes(_N_BINARY_FEATURES))
        .withColumn(
            "features",
            F.slice("categories", 1, _N_BINARY_FEATURES).cast("array<double>"),
        )
    )


def _run_naive_bayes(
    warehouse: Warehouse, examples: DataFrame, model_type: str, smoothing: float
) -> DataFrame:
    model = fit_naive_bayes(train_fold(examples), "binary_label", model_type, smoothing)
    predictions = (
        model.score(examples)
        if model
        else empty_predictions(examples, "prediction", "probability")
    )
    predictions = predictions.select(
        "point_id", "fold", "binary_label", "prediction", "probability"
    )
    return write_and_evaluate_predictions(
        warehouse, f"naive_bayes_{model_type}", predictions, "binary_label", True
    )


def naive_bayes_multinomial(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    smoothing: float = 1.0,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train multinomial naive Bayes on the absolute feature values, and score every point."""
    abs_features = F.expr(array_of(n_features, lambda i: f"abs(features[{i}])"))
    examples = read_labeled_points(
        spark, data_dir, "binary_label", n_features
    ).withColumn("features", abs_features)
    return _run_naive_bayes(
        Warehouse(spark, output_dir), examples, "multinomial", smoothing
    )


def naive_bayes_bernoulli(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    smoothing: float = 1.0,
) -> DataFrame:
    """Train Bernoulli naive Bayes on the eight binary features, and score every point."""
    return _run_naive_bayes(
        Warehouse(spark, output_dir),
        _read_binary_feature_examples(spark, data_dir),
        "bernoulli",
        smoothing,
    )


def fit_and_score(
    spark: SparkSession, data_dir: str, n_features: int = N_FEATURES
) -> DataFrame:
    """Fit least squares and naive Bayes, and return their respective RMSE and accuracy on both folds."""

    def build_summary_row(
        model_name: str, examples: DataFrame, metric: Column
    ) -> tuple:
        fold_metrics = metrics.compute_fold_metrics(examples, metric=metric)
        train, test = (
            fold_metrics.get(fold, {"n_rows": 0, "metric": None})
            for fold in ("train", "test")
        )
        return (
            model_name,
            train["n_rows"],
            test["n_rows"],
            train["metric"],
            test["metric"],
        )

    def run_regression() -> tuple:
        examples = read_labeled_points(spark, data_dir, "response", n_features)
        model = linear.fit_least_squares(train_fold(examples), "response")
        rmse = metrics.rmse(model.margin(), F.col("response")) if model else F.lit(None)
        return build_summary_row("least_squares", examples, rmse)

    def run_classification() -> tuple:
        examples = _read_binary_feature_examples(spark, data_dir)
        model = fit_naive_bayes(train_fold(examples), "binary_label", "bernoulli")
        if model is None:
            return build_summary_row("naive_bayes", examples, F.lit(None))
        accuracy = metrics.accuracy(F.col("prediction"), F.col("binary_label"))
        return build_summary_row("naive_bayes", model.score(examples), accuracy)

    return create_small_dataframe(
        spark,
        run_concurrently(spark, [run_regression, run_classification]),
        "model_name string, n_train bigint, n_test bigint, training_metric double, test_metric double",
    )
