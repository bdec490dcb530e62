from collections import defaultdict

import pytest

from millrace.mining import itemsets, sequences
from millrace.plans import mining, mining_sql
from millrace.session import create_small_dataframe
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_job_result,
    read_table_rows,
)

JOBS = {
    mining.basket_profile: mining_sql.BASKET_PROFILE,
    mining.sequence_profile: mining_sql.SEQUENCE_PROFILE,
    mining.frequent_itemsets: mining_sql.FREQUENT_ITEMSETS,
}


def read_shopper_sequences(data_dir) -> list[list[set]]:
    baskets_by_shopper = defaultdict(list)
    for row in sorted(
        read_table_rows(data_dir, "baskets"),
        key=lambda row: (row["bought_at"], row["basket_id"]),
    ):
        baskets_by_shopper[row["shopper_id"]].append(
            set(row["item_codes"] or ()) - {None}
        )
    return [
        sequence
        for shopper_id, sequence in baskets_by_shopper.items()
        if shopper_id is not None
    ]


def brute_force_patterns(all_sequences, max_items=10) -> list[tuple[list, int]]:
    def contains_pattern(sequence, pattern) -> bool:
        remaining_baskets = iter(sequence)
        return all(
            any(basket.issuperset(items) for basket in remaining_baskets)
            for items in pattern
        )

    def filter_frequent(patterns):
        support_counts = (
            (pattern, sum(contains_pattern(s, pattern) for s in all_sequences))
            for pattern in patterns
        )
        return [
            (pattern, support)
            for pattern, support in support_counts
            if 2 * support >= len(all_sequences)
        ]

    level = filter_frequent(
        [[item]]
        for item in set().union(*(basket for s in all_sequences for basket in s))
    )
    items = [pattern[0][0] for pattern, _ in level]
    frequent_patterns = []
    for _ in range(max_items):
        frequent_patterns += level
        sequence_extensions = [[*p, [item]] for p, _ in level for item in items]
        itemset_extensions = [
            [*p[:-1], [*p[-1], item]]
            for p, _ in level
            for item in items
            if item > p[-1][-1]
        ]
        level = filter_frequent(sequence_extensions + itemset_extensions)
    return frequent_patterns


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(
        get_job_result(spark, job, data_dir, among=JOBS), JOBS[job], data_dir
    )


@pytest.mark.parametrize("max_candidates", [100, 4])
def test_min_support_is_inclusive_for_both_algorithms(spark, max_candidates):
    baskets = create_small_dataframe(
        spark, [([1, 2],)] * 7 + [([3],)] * 6 + [([4],)] * 687, "items array<int>"
    )
    actual = itemsets.frequent_itemsets(baskets, 0.01, max_candidates)
    assert_rows_equal(actual, [([1], 7), ([2], 7), ([1, 2], 7), ([4], 687)])


def test_frequent_sequences_match_brute_force(spark, data_dir):
    expected = [
        (
            "|".join(",".join(map(str, items)) for items in pattern),
            sum(map(len, pattern)),
            support,
        )
        for pattern, support in brute_force_patterns(read_shopper_sequences(data_dir))
    ]
    assert_rows_equal(mining.frequent_sequences(spark, data_dir), expected)


@pytest.mark.parametrize("max_sequence_items", [5, 65])
def test_join_fallback_for_long_sequences_matches_brute_force(
    spark, sample_dir, max_sequence_items
):
    all_sequences = read_shopper_sequences(sample_dir)
    assert any(
        sum(map(len, sequence)) > max_sequence_items for sequence in all_sequences
    )
    rows = [
        (sequence_id, n, sorted(basket))
        for sequence_id, s in enumerate(all_sequences)
        for n, basket in enumerate(s)
    ]
    baskets = create_small_dataframe(spark, rows, "owner int, n int, items array<int>")
    actual = sequences.frequent_sequences(
        baskets, ["n"], 0.5, 3, max_sequence_items=max_sequence_items
    )
    assert_rows_equal(actual, brute_force_patterns(all_sequences, max_items=3))
