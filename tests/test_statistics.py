import numpy as np
import pytest

from millrace.linalg import batches
from millrace.linalg.moments import moments
from millrace.plans import statistics, statistics_sql
from millrace.session import create_small_dataframe
from millrace.stats import chi_square, correlation
from tests.support import assert_matches_sql, assert_rows_equal, get_job_result

JOBS = {
    statistics.column_summary: statistics_sql.COLUMN_SUMMARY,
    statistics.pearson_matrix: statistics_sql.PEARSON_MATRIX,
    statistics.spearman_matrix: statistics_sql.SPEARMAN_MATRIX,
    statistics.chi_square_features: statistics_sql.FEATURE_LABEL_TESTS,
    statistics.chi_square_fit: statistics_sql.UNIFORMITY_TESTS,
    statistics.chi_square_table: statistics_sql.WORD_COUNTRY_TEST,
}


def matrix_to_df(spark, matrix):
    return create_small_dataframe(
        spark, enumerate(matrix.tolist()), "id bigint, x array<double>"
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(
        get_job_result(spark, job, data_dir, among=JOBS), JOBS[job], data_dir
    )


def test_pearson_is_shift_and_scale_invariant(spark):
    matrix = np.random.default_rng(1).normal(size=(200, 3)) @ np.triu(np.ones((3, 3)))
    result = correlation.pearson(
        matrix_to_df(spark, matrix * [1e-9, 1, 1e9] + [0, 1e8, 0]), "x", 3
    )
    actual = [row.correlation for row in result.orderBy("i", "j").collect()]
    assert actual == pytest.approx(np.corrcoef(matrix.T).ravel(), abs=1e-7)


def test_spearman_matches_numpy_for_wide_vectors(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    matrix = np.random.default_rng(2).normal(size=(50, 70))
    result = correlation.spearman(matrix_to_df(spark, np.exp(matrix)), "id", "x", 70)
    actual = [row.correlation for row in result.orderBy("i", "j").collect()]
    assert actual == pytest.approx(
        np.corrcoef(matrix.argsort(0).argsort(0).T).ravel(), abs=1e-12
    )


def test_tree_aggregation_merges_moments_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(batches, "FAN_IN", 3)
    matrix = np.random.default_rng(3).normal(size=(10, 2))
    summary = moments(matrix_to_df(spark, matrix).repartition(12, "id"), "x")
    assert summary.n_rows == 10
    assert summary.scatter == pytest.approx(np.cov(matrix.T) * 9)


def test_weighted_chi_square_matches_known_values(spark):
    cells = create_small_dataframe(
        spark,
        [("a", "x", 10), ("a", "y", 20), ("b", "x", 30)],
        "r string, c string, n int",
    )
    assert_rows_equal(
        chi_square.independence_test(cells, "r", "c", weight="n"), [(60, 30.0, 1, 0.0)]
    )
    assert_rows_equal(
        chi_square.goodness_of_fit_test(cells, "c", weight="n"),
        [(60, 2, 20 / 3, 1, 0.009823)],
    )
    assert_rows_equal(
        chi_square.independence_test(cells.filter("r = 'a'"), "r", "c"),
        [(2, 0.0, 0, 1.0)],
    )
