"""Test that jobs handle empty tables and that ML jobs handle a single training example."""

import math

import pytest

from millrace.cli import find_jobs
from tests.support import get_job_result, to_sorted_rows, write_tables

JOBS = {
    name: job for name, job in find_jobs().items() if "data_dir" in job.__annotations__
}

# Jobs that return a fixed number of rows regardless of input.
EMPTY_INPUT_ROW_COUNTS = {
    "basket_profile": 1,
    "fit_and_score": 2,
    "kv_count": 2,
    "kv_count_odd": 1,
    "kv_profile": 1,
    "label_profile": 3,
    "pearson_matrix": 256,
    "run_workload_trials": 3,
    "sequence_profile": 1,
    "spearman_matrix": 256,
    "tag_categorical_features": 32,
    "web_query_suite": 20,
}

SINGLE_EXAMPLE_ROW_COUNTS = {
    "linear_regression_descent": 51,
    "linear_regression_elastic_net": 34,
    "logistic_regression_ridge": 0,
    "naive_bayes_multinomial": 1,
    "fit_and_score": 2,
    "decision_tree_classifier": 1,
    "forest_regressor": 1,
    "boosted_trees_classifier": 1,
    "factorize_ratings": 1,
    "factorize_implicit_feedback": 1,
    "recommend_users": 1,
    "kmeans_clusters": 1,
    "gaussian_mixture": 0,
    "topic_model_em": 20,
    "truncated_svd": 18,
    "pca_projection": 0,
    "chi_square_features": 16,
}


@pytest.fixture(scope="module")
def single_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("single"),
        points=[(1, "train", 1.0, 3.0, 0.5, [1] * 16, [0.1] * 16)],
        ratings=[(1, 1, 3.0, 0.0, "train")],
        corpus_lines=[(1, 1, "word")],
        embeddings=[(1, [0.1] * 64)],
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables(spark, empty_dir, name):
    result = get_job_result(spark, JOBS[name], empty_dir, among=JOBS.values())
    assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", SINGLE_EXAMPLE_ROW_COUNTS)
def test_single_example(spark, single_dir, name):
    rows = to_sorted_rows(
        get_job_result(
            spark,
            JOBS[name],
            single_dir,
            among=map(JOBS.get, SINGLE_EXAMPLE_ROW_COUNTS),
        )
    )
    assert len(rows) == SINGLE_EXAMPLE_ROW_COUNTS[name]
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
