"""Data skew tests: a hot key holding at least a third of the rows must be split across tasks."""

import pytest
from pyspark.sql import functions as F

from millrace.operators.joins import (
    lookup_join,
    many_to_many_join,
    size_aware_lookup_join,
)
from millrace.operators.ordering import (
    top_k_per_group,
    with_global_row_number,
    with_running_total,
)
from millrace.operators.partitioning import shuffle_width
from tests.support import assert_rows_equal, get_executed_plan, to_sorted_rows

N_ROWS = 30_000


@pytest.fixture
def rows(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 3 > 0, 0, id) AS key"
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_skew_join_applies_when_lookup_is_grouped_by_join_key(rows, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined = lookup_join(rows, rows.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(
        joined.groupBy("key").agg(F.sum("id"), F.max("count"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_is_broadcast_only_below_size_threshold(rows, how):
    lookup = rows.filter("id < 90").groupBy("key").count()
    broadcast_join, shuffle_join = (
        size_aware_lookup_join(rows, lookup, ["key"], how, limit)
        for limit in (10_000, 100)
    )
    assert "BroadcastHashJoin" in get_executed_plan(broadcast_join)
    assert "Broadcast" not in get_executed_plan(shuffle_join)
    expected = to_sorted_rows(rows.join(lookup, "key", how))
    assert to_sorted_rows(broadcast_join) == to_sorted_rows(shuffle_join) == expected


@pytest.mark.parametrize(
    "payload", ["array(text)", "map(1, text)", "array(struct(map(text, array(1))))"]
)
def test_nested_payloads_count_toward_broadcast_threshold(rows, payload):
    for length, should_broadcast in ((1, True), (5000, False)):
        texts = rows.filter("id < 10").selectExpr(
            "id AS key", f"repeat('x', {length}) AS text"
        )
        lookup = texts.selectExpr("key", f"{payload} AS payload")
        joined = size_aware_lookup_join(rows.limit(5), lookup, ["key"], "left", 10_000)
        assert ("Broadcast" in get_executed_plan(joined)) == should_broadcast


def test_join_key_skewed_on_both_sides_is_split_across_tasks(rows):
    left, right = (
        rows.filter("id < 300").withColumnRenamed("id", name) for name in "ab"
    )
    joined = many_to_many_join(left, right, "key", "a", "b", slice_rows=20)
    assert_rows_equal(joined, to_sorted_rows(left.join(right, "key")))
    assert largest_task_share(joined) < 0.25


def test_sort_splits_duplicate_rows_across_partitions(rows):
    numbered = with_global_row_number(rows.select("key"), ["key"], "position")
    assert [row.position for row in numbered.collect()] == list(range(N_ROWS))
    assert largest_task_share(numbered) < 0.25


def test_running_total_accumulates_across_partitions(rows):
    totals = with_running_total(rows, ["id"], "id", "total")
    assert totals.filter("total = id * (id + 1) / 2").count() == N_ROWS


def test_group_limit_applies_before_the_shuffle(rows):
    top_k = top_k_per_group(rows, ["key"], ["id"], 2, "place").filter("key = 0")
    assert_rows_equal(top_k, [(0, 0, 1), (1, 0, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(top_k)


def test_overlapping_shuffle_width_contexts_restore_session_config(spark):
    first = shuffle_width(spark, 3)
    second = shuffle_width(spark, 5)
    first.__enter__()
    second.__enter__()
    for context, expected_partitions in ((first, "5"), (second, "8")):
        context.__exit__(None, None, None)
        assert spark.conf.get("spark.sql.shuffle.partitions") == expected_partitions
