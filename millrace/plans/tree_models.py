"""Jobs that fit tree models on the train fold, save the models and predictions, and report metrics."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.learning.labels import train_fold
from millrace.learning.sparse_forest import train_and_score
from millrace.learning.tagging import (
    validate_against_metadata,
    read_arities,
    with_label_metadata,
    vector_with_metadata,
)
from millrace.learning.trees import TreeLearner
from millrace.operators.caching import cached
from millrace.operators.partitioning import repartition_by_id
from millrace.plans.examples import (
    CATEGORY_ARITIES,
    LABEL_CLASSES,
    N_FEATURES,
    has_valid_codes,
    read_labeled_points,
    write_and_evaluate_predictions,
    empty_predictions,
)
from millrace.sources.sparse_text import (
    SparseExamples,
    parse_sparse_examples,
    read_sparse_examples,
)
from millrace.sources.tables import read_table
from millrace.storage.warehouse import Warehouse

# The feature vector holds the categorical features followed by the numeric features.
_FEATURES_EXPR = "cast(categories AS array<double>) || features"


def _feature_arities(n_features: int) -> tuple[int, ...]:
    return CATEGORY_ARITIES + (0,) * n_features


def tag_categorical_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Write the examples with nominal or numeric metadata for each feature, and count invalid values.

    A vector cannot hold a null, so a missing value is stored as NaN.
    """
    points = read_table(spark, data_dir, "points").filter(
        (F.size("categories") == len(CATEGORY_ARITIES))
        & (F.size("features") == n_features)
    )
    values = F.expr(
        f"transform({_FEATURES_EXPR}, value -> coalesce(value, double('NaN')))"
    )
    examples = points.select(
        "point_id",
        "fold",
        "class_label",
        vector_with_metadata(values, _feature_arities(n_features)),
    )
    examples = with_label_metadata(
        examples, "class_label", LABEL_CLASSES["class_label"]
    )
    saved_examples = Warehouse(spark, output_dir).replace("tagged_examples", examples)
    return validate_against_metadata(
        saved_examples, F.unwrap_udt("inputs")["values"], read_arities(saved_examples)
    )


def _train_and_score(
    warehouse: Warehouse,
    data_dir: str,
    job_name: str,
    label_col: str,
    learner_factory: Callable[[int], TreeLearner],
    n_features: int,
) -> DataFrame:
    learner = learner_factory(LABEL_CLASSES[label_col])
    n_categorical = len(CATEGORY_ARITIES)
    valid_points = (
        read_labeled_points(warehouse.spark, data_dir, label_col, n_features)
        .filter(
            (F.size("categories") == n_categorical) & has_valid_codes(n_categorical)
        )
        .select("point_id", "fold", label_col, "categories", "features")
    )
    feature_vector = vector_with_metadata(
        F.expr(_FEATURES_EXPR), _feature_arities(n_features)
    )
    repartitioned = repartition_by_id(
        valid_points, ["point_id"], train_fold(valid_points).count()
    )
    with cached(
        repartitioned.select("point_id", "fold", label_col, feature_vector)
    ) as examples:
        model = learner.fit(train_fold(examples), label_col)
        if model:
            warehouse.keep_model(f"{job_name}_model", model)
        predictions = (
            model.transform(examples)
            if model
            else empty_predictions(examples, "prediction")
        )
        predictions = predictions.select("point_id", "fold", label_col, "prediction")
        return write_and_evaluate_predictions(
            warehouse, job_name, predictions, label_col, learner.n_classes > 0
        )


def decision_tree_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depth: int = 5,
    max_bins: int = 32,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train a decision tree on the five-class label using Gini impurity, and score every point."""
    learner_factory = partial(TreeLearner, "tree", depth=depth, max_bins=max_bins)
    warehouse = Warehouse(spark, output_dir)
    return _train_and_score(
        warehouse,
        data_dir,
        "decision_tree_classifier",
        "class_label",
        learner_factory,
        n_features,
    )


def decision_tree_regressor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depth: int = 5,
    max_bins: int = 32,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train a decision tree on the response using variance reduction, and score every point."""
    learner_factory = partial(TreeLearner, "tree", depth=depth, max_bins=max_bins)
    warehouse = Warehouse(spark, output_dir)
    return _train_and_score(
        warehouse,
        data_dir,
        "decision_tree_regressor",
        "response",
        learner_factory,
        n_features,
    )


def forest_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depth: int = 10,
    subset: str = "sqrt",
    n_trees: int = 10,
    max_bins: int = 32,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train a random forest on the five-class label, and score every point."""
    learner_factory = partial(
        TreeLearner,
        "forest",
        depth=depth,
        subset=subset,
        n_trees=n_trees,
        max_bins=max_bins,
    )
    warehouse = Warehouse(spark, output_dir)
    return _train_and_score(
        warehouse,
        data_dir,
        "forest_classifier",
        "class_label",
        learner_factory,
        n_features,
    )


def forest_regressor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depth: int = 10,
    subset: str = "onethird",
    n_trees: int = 10,
    max_bins: int = 32,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train a random forest on the response, and score every point."""
    learner_factory = partial(
        TreeLearner,
        "forest",
        depth=depth,
        subset=subset,
        n_trees=n_trees,
        max_bins=max_bins,
    )
    warehouse = Warehouse(spark, output_dir)
    return _train_and_score(
        warehouse, data_dir, "forest_regressor", "response", learner_factory, n_features
    )


def boosted_trees_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depth: int = 5,
    n_trees: int = 10,
    max_bins: int = 32,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train gradient-boosted trees on the binary label using log loss, and score every point."""
    learner_factory = partial(
        TreeLearner, "boosted", depth=depth, n_trees=n_trees, max_bins=max_bins
    )
    warehouse = Warehouse(spark, output_dir)
    return _train_and_score(
        warehouse,
        data_dir,
        "boosted_trees_classifier",
        "binary_label",
        learner_factory,
        n_features,
    )


def boosted_trees_regressor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depth: int = 5,
    n_trees: int = 10,
    max_bins: int = 32,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Train gradient-boosted trees on the response using squared loss, and score every point."""
    learner_factory = partial(
        TreeLearner, "boosted", depth=depth, n_trees=n_trees, max_bins=max_bins
    )
    warehouse = Warehouse(spark, output_dir)
    return _train_and_score(
        warehouse,
        data_dir,
        "boosted_trees_regressor",
        "response",
        learner_factory,
        n_features,
    )


def _score_sparse_examples(
    warehouse: Warehouse,
    job_name: str,
    examples: SparseExamples,
    learner: TreeLearner,
    test_fraction: float,
) -> DataFrame:
    result = train_and_score(examples, learner, test_fraction)
    predictions, classes, model, feature_slots = result or (
        empty_predictions(examples.rows, "prediction"),
        [],
        None,
        None,
    )
    if model:
        warehouse.replace(f"{job_name}_slots", feature_slots)
        warehouse.keep_model(f"{job_name}_model", model)
    warehouse.report(
        f"{job_name}_input",
        {
            "width": examples.width,
            "rejected_lines": examples.n_rejected,
            "classes": [row.asDict() for row in classes],
        },
    )
    is_classification = F.lit(bool(classes)).alias("is_classification")
    predictions = predictions.select(
        "file_path", "line_no", "fold", is_classification, "label_value", "prediction"
    )
    return write_and_evaluate_predictions(
        warehouse, job_name, predictions, "label_value", bool(classes)
    )


def forest_from_sparse_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_fraction: float = 0.2,
    n_trees: int = 10,
    depth: int = 5,
    max_bins: int = 32,
) -> DataFrame:
    """Infer the task type from the imported sparse files, train a random forest, and score both folds.

    If there are no test files, ``test_fraction`` of the training examples are held out.
    """
    examples = parse_sparse_examples(read_table(spark, data_dir, "import_lines"))
    warehouse = Warehouse(spark, output_dir)
    learner = TreeLearner("forest", 0, depth, n_trees, max_bins)
    return _score_sparse_examples(
        warehouse, "forest_from_sparse_files", examples, learner, test_fraction
    )


def trees_from_libsvm(
    spark: SparkSession,
    train_dir: str,
    output_dir: str | None = None,
    test_dir: str | None = None,
    test_fraction: float = 0.2,
    ensemble: str = "forest",
    n_trees: int = 10,
    depth: int = 5,
    max_bins: int = 32,
) -> DataFrame:
    """Train a decision tree, random forest or boosted trees on the given LibSVM files, and score every example."""
    learner = TreeLearner(
        ensemble, n_classes=0, depth=depth, n_trees=n_trees, max_bins=max_bins
    )
    warehouse = Warehouse(spark, output_dir)
    examples = read_sparse_examples(spark, train_dir, test_dir)
    return _score_sparse_examples(
        warehouse, "trees_from_libsvm", examples, learner, test_fraction
    )
