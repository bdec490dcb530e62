import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassificationModel

from millrace.learning.trees import TreeLearner
from millrace.plans import tree_models
from tests.support import (
    assert_rows_equal,
    to_line_rows,
    read_report,
    to_sorted_rows,
    run_side_by_side,
    read_table_rows,
    write_tables,
    write_text_files,
)

# Each job's label column and maximum test error, as a fraction of a constant baseline's error.
ERROR_LIMITS = {
    tree_models.decision_tree_classifier: ("class_label", 0.6),
    tree_models.decision_tree_regressor: ("response", 0.6),
    tree_models.forest_classifier: ("class_label", 0.7),
    tree_models.forest_regressor: ("response", 0.6),
    tree_models.boosted_trees_classifier: ("binary_label", 0.75),
    tree_models.boosted_trees_regressor: ("response", 0.6),
    tree_models.forest_from_sparse_files: ("label_value", 0.6),
}


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("trees")
    return output_dir, run_side_by_side(
        lambda job: job(spark, sample_dir, str(output_dir)), tuple(ERROR_LIMITS)
    )


@pytest.mark.parametrize("job", ERROR_LIMITS)
def test_held_out_error_beats_constant_baseline(trained, job):
    label_col, max_error_ratio = ERROR_LIMITS[job]
    output_dir, futures = trained
    scored = futures[job].result().toPandas()
    train, test = (scored[scored.fold == fold] for fold in ("train", "test"))
    metrics = read_report(output_dir, f"{job.__name__}_quality")["test"]
    if label_col == "response":
        error = np.sqrt(np.mean((test.prediction - test[label_col]) ** 2))
        baseline_error = np.sqrt(
            np.mean((train[label_col].mean() - test[label_col]) ** 2)
        )
        assert metrics["rmse"] == pytest.approx(error)
    else:
        error = np.mean(test.prediction != test[label_col])
        baseline_error = np.mean(train[label_col].mode()[0] != test[label_col])
        assert metrics["accuracy"] == pytest.approx(100 * (1 - error))
        assert set(scored.prediction) <= set(train[label_col])
    assert error <= max_error_ratio * baseline_error


def test_saved_forest_has_documented_structure(trained):
    output_dir, _ = trained
    forest = RandomForestClassificationModel.load(
        str(output_dir / "forest_classifier_model")
    )
    assert (len(forest.trees), forest.numClasses, forest.numFeatures) == (10, 5, 32)
    assert max(tree.depth for tree in forest.trees) <= 10
    assert " in {" in forest.toDebugString


def test_leaves_predict_mean_training_label(spark, data_dir):
    scored = tree_models.decision_tree_regressor(spark, data_dir).toPandas()
    means = scored[scored.fold == "train"].groupby("prediction").response.mean()
    assert len(means) == scored.prediction.nunique() <= 32
    assert means.values == pytest.approx(means.index.values)


def test_handles_fewer_train_rows_than_categories_and_drops_invalid_rows(
    spark, odd_dir
):
    scored = tree_models.forest_classifier(spark, odd_dir).toPandas()
    assert scored.fold.value_counts().to_dict() == {"train": 18, "test": 6, "spare": 1}


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_dir, tmp_path):
    points = read_table_rows(sample_dir, "points")[:400]
    relabeled = [
        {**point, "response": 0.0} if point["fold"] == "test" else point
        for point in points
    ]
    before = tree_models.forest_regressor(
        spark, write_tables(tmp_path / "a", points=points), depth=3
    )
    after = tree_models.forest_regressor(
        spark, write_tables(tmp_path / "b", points=relabeled[::-1]), depth=3
    )
    assert_rows_equal(after.drop("response"), to_sorted_rows(before.drop("response")))


def test_forest_is_deterministic_with_more_partitions_than_cores(
    spark, sample_dir, tmp_path
):
    points = spark.read.parquet(f"{sample_dir}/points.parquet")
    n_files = 2 * spark.sparkContext.defaultParallelism
    points.repartition(n_files).write.parquet(str(tmp_path / "points.parquet"))
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.files.minPartitionNum", n_files)
    assert (
        isolated_session.read.parquet(
            str(tmp_path / "points.parquet")
        ).rdd.getNumPartitions()
        == n_files
    )

    settings = {"depth": 4, "n_trees": 3, "max_bins": 24}
    scored = tree_models.forest_classifier(
        isolated_session, str(tmp_path), str(tmp_path / "out"), **settings
    )
    assert_rows_equal(
        scored,
        to_sorted_rows(tree_models.forest_classifier(spark, sample_dir, **settings)),
    )
    forest = RandomForestClassificationModel.load(
        str(tmp_path / "out/forest_classifier_model")
    )
    assert (len(forest.trees), forest.getMaxBins()) == (3, 24)


@pytest.mark.parametrize("index", [2048, 2049])
def test_sparse_forest_finds_informative_feature_at_any_index(spark, tmp_path, index):
    lines = [f"{n % 2} 1:{n % 7} {index}:{n % 2 + 1}" for n in range(1000)]
    data_dir = write_tables(
        tmp_path,
        import_lines=to_line_rows({"train/a": lines[:800], "test/a": lines[800:]}),
    )
    scored = tree_models.forest_from_sparse_files(spark, data_dir, str(tmp_path))
    assert scored.where("prediction != label_value").count() == 0
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "forest_from_sparse_files_slots")),
        [(1, 0), (index, 1)],
    )


def test_trees_from_libsvm_accepts_arbitrary_paths(spark, tmp_path):
    write_text_files(
        tmp_path, {"learn/a": ["-1 1:1", "4 2:1"] * 20, "b.txt": ["4 2:1", "4 3:1"]}
    )
    scored = tree_models.trees_from_libsvm(
        spark,
        str(tmp_path / "learn"),
        test_dir=str(tmp_path / "b.txt"),
        ensemble="tree",
    )
    assert to_sorted_rows(
        scored.where("fold = 'test'").select("file_path", "prediction")
    ) == [("test/b.txt", 4.0)]


def test_sparse_regression_with_large_feature_index_and_no_test_files(spark, tmp_path):
    lines = [f"{n % 2 * 10}.5 3:1 {'999999999:1' * (n % 2)}" for n in range(200)] + [
        "0.5"
    ]
    data_dir = write_tables(tmp_path, import_lines=to_line_rows({"train/a": lines}))
    scored = tree_models.forest_from_sparse_files(spark, data_dir).toPandas()
    assert len(scored) == 201 and not scored.is_classification.any()
    assert 20 <= (scored.fold == "test").sum() <= 60
    assert ((scored.prediction > 5.5) == (scored.label_value > 5.5)).all()


def test_sparse_files_with_one_class_and_no_features(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, import_lines=to_line_rows({"train/a": ["7", "7.0"], "test/a": ["7"]})
    )
    scored = tree_models.forest_from_sparse_files(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert [(row.is_classification, row.prediction) for row in scored] == [
        (True, 7.0)
    ] * 3
    (class_stats,) = read_report(tmp_path, "forest_from_sparse_files_input")["classes"]
    assert class_stats == {
        "label_value": 7.0,
        "class_index": 0,
        "n_train": 2,
        "n_test": 1,
        "fraction": 1.0,
    }


@pytest.mark.parametrize(
    ("settings", "message"),
    [
        ({"ensemble": "tree", "n_classes": 1}, "at least 2"),
        ({"ensemble": "boosted", "n_classes": 3}, "two classes"),
        (
            {"ensemble": "forest", "n_classes": 0, "subset": "half"},
            "unknown input subset",
        ),
    ],
)
def test_invalid_settings_are_rejected(settings, message):
    with pytest.raises(ValueError, match=message):
        TreeLearner(**settings)
