import zlib

import pytest
from pyspark.sql import functions as F

from millrace.operators.caching import STORAGE_LEVELS, materialized
from millrace.operators.keyvalue import fold_by_key, fold_whole_groups, sum_of_array
from millrace.plans import keyvalue, keyvalue_sql
from millrace.session import create_small_dataframe
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_job_result,
    to_sorted_rows,
    run_sql,
)

JOBS = {
    keyvalue.kv_sum_by_key: keyvalue_sql.SUMS_BY_KEY,
    keyvalue.kv_sum_by_key_int: keyvalue_sql.SUMS_BY_INTEGER_KEY,
    keyvalue.kv_group_then_sum: keyvalue_sql.GROUP_SIZES_AND_SUMS,
    keyvalue.kv_count: keyvalue_sql.COUNTS_BY_STORAGE_LEVEL,
    keyvalue.kv_count_odd: keyvalue_sql.ODD_COUNTS,
    keyvalue.kv_text_store: keyvalue_sql.STORED_PAIRS,
    keyvalue.kv_profile: keyvalue_sql.PROFILE,
    keyvalue.kv_encode_ids: keyvalue_sql.ENCODED_IDS,
}
SORT_JOBS = {
    keyvalue.kv_sort_by_key: keyvalue_sql.TEXT_PAIRS,
    keyvalue.kv_sort_by_key_int: keyvalue_sql.INTEGER_PAIRS,
}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(
        get_job_result(spark, job, data_dir, among=JOBS), JOBS[job], data_dir
    )


@pytest.mark.parametrize("job", SORT_JOBS)
def test_sort_returns_all_pairs_in_global_order(spark, data_dir, configure, job):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    result = job(spark, data_dir)
    positions, keys, _ = zip(*result.collect())
    assert list(positions) == list(range(1, len(positions) + 1))
    assert list(keys) == sorted(keys, key=lambda key: (key is not None, key))
    assert_matches_sql(result.drop("sort_position"), SORT_JOBS[job], data_dir)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    approx_rows = to_sorted_rows(keyvalue.kv_profile_approx(spark, data_dir))
    exact_rows = to_sorted_rows(
        run_sql(keyvalue_sql.DISTINCT_COUNTS_BY_STREAM, data_dir)
    )
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


@pytest.fixture
def skewed_pairs(spark):
    return create_small_dataframe(
        spark, [(None, n) for n in range(100)] + [("a", 2), ("a", 1)], "k string, v int"
    )


def test_fold_receives_all_values_in_group(skewed_pairs):
    folded = fold_by_key(skewed_pairs, "k", F.col("v"), F.sort_array, F.flatten)
    assert_rows_equal(folded, [(None, 100, list(range(100))), ("a", 2, [1, 2])])


def test_fold_splits_hot_key_into_slices(skewed_pairs):
    sums = fold_by_key(
        skewed_pairs, "k", F.col("v"), sum_of_array, sum_of_array, max_group_values=10
    )
    assert_rows_equal(sums, [(None, 100, 4950), ("a", 2, 3)])
    max_slice_sizes = fold_by_key(
        skewed_pairs, "k", F.col("v"), F.size, F.array_max, max_group_values=10
    )
    assert max_slice_sizes.filter("k IS NULL").first().folded < 25


def test_fold_splits_duplicate_values_from_single_partition(spark):
    pairs = spark.range(12_345, numPartitions=1).selectExpr("'a' AS k", "7 AS v")
    max_slice_row = fold_by_key(
        pairs, "k", F.col("v"), F.size, F.array_max, max_group_values=1000
    ).first()
    assert max_slice_row.n_values == 12_345 and max_slice_row.folded < 1500


def test_fold_whole_groups_streams_all_hot_key_values_in_batches(spark):
    def get_sum_and_max_batch_size(arrays):
        batch_stats = [(array.sum().as_py(), len(array)) for array in arrays]
        return [
            sum(total for total, _ in batch_stats),
            max(size for _, size in batch_stats),
        ]

    pairs = spark.range(120_002).selectExpr("if(id < 2, 'a', null) AS k", "id AS v")
    folded = fold_whole_groups(
        pairs, "k", F.col("v"), get_sum_and_max_batch_size, "array<bigint>"
    )
    assert_rows_equal(
        folded, [(None, 120_000, [sum(range(2, 120_002)), 10_000]), ("a", 2, [1, 2])]
    )


def test_text_store_is_deflate_compressed_and_reused(
    spark, odd_dir, sample_dir, tmp_path, caplog
):
    initial_rows = to_sorted_rows(keyvalue.kv_text_store(spark, odd_dir, str(tmp_path)))
    files = {path: path.read_bytes() for path in tmp_path.rglob("part-*.deflate")}
    assert b"0000000007\t+2\n" in b"".join(map(zlib.decompress, files.values()))

    assert_rows_equal(
        keyvalue.kv_text_store(spark, sample_dir, str(tmp_path)), initial_rows
    )
    assert "Reusing" in caplog.text
    assert files == {
        path: path.read_bytes() for path in tmp_path.rglob("part-*.deflate")
    }


@pytest.mark.parametrize("level", STORAGE_LEVELS)
def test_materialized_persists_on_enter_and_unpersists_on_exit(spark, level):
    df = spark.range(7)
    with materialized(df, level) as cached:
        assert (cached.n_rows, df.storageLevel) == (7, STORAGE_LEVELS[level])
    assert not df.storageLevel.useDisk


def test_invalid_options_are_rejected(spark, odd_dir):
    with pytest.raises(ValueError, match="unknown storage level"):
        keyvalue.kv_count(spark, odd_dir, levels=("tape",))
    with pytest.raises(ValueError, match="1 to 64 digits"):
        keyvalue.kv_encode_ids(spark, odd_dir, width=65)
