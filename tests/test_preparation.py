import pytest

from millrace.learning import ratings
from millrace.learning.tagging import read_arities
from millrace.plans import preparation, preparation_sql, tree_models, tree_models_sql
from millrace.session import create_small_dataframe
from millrace.storage.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    read_report,
    get_job_result,
    to_sorted_rows,
    read_table_rows,
    write_tables,
)

JOBS = {
    preparation.load_sparse_points: preparation_sql.SPARSE_POINTS,
    preparation.label_profile: preparation_sql.LABEL_PROFILE,
    preparation.class_distribution: preparation_sql.CLASS_DISTRIBUTION,
    preparation.prune_ratings: preparation_sql.PRUNED_RATINGS,
    tree_models.tag_categorical_features: tree_models_sql.INPUT_VALIDITY,
}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(
        get_job_result(spark, job, data_dir, among=JOBS), JOBS[job], data_dir
    )


def test_rejected_lines_are_reported(spark, odd_dir, tmp_path):
    preparation.load_sparse_points(spark, odd_dir, str(tmp_path))
    assert read_report(tmp_path, "load_sparse_points") == {
        "width": 3,
        "rejected_lines": 10,
    }


def test_label_mapping_is_shared_across_folds(spark, odd_dir, tmp_path):
    preparation.class_distribution(spark, odd_dir, str(tmp_path))
    relabeled = Warehouse(spark, str(tmp_path)).read("relabeled_examples")
    assert_rows_equal(
        relabeled.filter("fold = 'test'").select("line"),
        [("4 003:1",), ("2 4:1",), ("0",)],
    )


def test_categorical_metadata_is_stored_with_examples(spark, odd_dir, tmp_path):
    tree_models.tag_categorical_features(spark, odd_dir, str(tmp_path))
    stored = Warehouse(spark, str(tmp_path)).read("tagged_examples")
    assert read_arities(stored) == [2] * 8 + [20] * 8 + [0] * 16
    assert stored.schema["class_label"].metadata["ml_attr"] == {
        "type": "nominal",
        "num_vals": 5,
    }


def test_split_depends_only_on_seed_and_id(spark, sample_dir, tmp_path):
    points = read_table_rows(sample_dir, "points")
    fold_by_id = dict(to_sorted_rows(preparation.train_test_split(spark, sample_dir)))
    assert sorted(fold_by_id) == sorted(point["point_id"] for point in points)
    assert list(fold_by_id.values()).count("test") / len(fold_by_id) == pytest.approx(
        0.2, abs=0.03
    )

    reversed_subset_dir = write_tables(tmp_path, points=points[:100:-1])
    assert (
        dict(
            to_sorted_rows(preparation.train_test_split(spark, reversed_subset_dir))
        ).items()
        <= fold_by_id.items()
    )
    assert (
        dict(to_sorted_rows(preparation.train_test_split(spark, sample_dir, seed=6)))
        != fold_by_id
    )


def test_out_of_range_test_fraction_is_rejected(spark, odd_dir):
    with pytest.raises(ValueError, match="between 0 and 1"):
        preparation.train_test_split(spark, odd_dir, test_fraction=1.5)


@pytest.mark.parametrize(("implicit", "error"), [(False, 3.0), (True, 1.0)])
def test_rating_rmse_includes_only_predicted_pairs(spark, implicit, error):
    key_schema = "user_id bigint, product_id bigint"
    rows = [(1, product_id, 0.0, "test") for product_id in (0, 0, 1)]
    observed = create_small_dataframe(
        spark, rows, f"{key_schema}, v double, fold string"
    )
    predicted = create_small_dataframe(
        spark, [(1, 0, 3.0), (2, 0, 9.0)], f"{key_schema}, prediction double"
    )
    assert_rows_equal(
        ratings.rating_rmse(predicted, observed, "v", implicit), [("test", 2, error)]
    )
