"""Frequent sequential pattern mining.

The input has one row per basket: an ``owner``, whose baskets form one sequence, the ordering
columns, and a sorted array of distinct ``items``. A pattern is an array of sorted itemsets.
"""

from collections.abc import Sequence

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.mining.itemsets import count_to_support, min_count
from millrace.operators.joins import (
    lookup_join,
    many_to_many_join,
    size_aware_lookup_join,
    union_all,
)
from millrace.operators.ordering import with_global_row_number
from millrace.operators.partitioning import get_parallelism
from millrace.options import require_positive
from millrace.storage.scratch import checkpoint

MAX_SEQUENCE_ITEMS = 50_000
MAX_LOCAL_ITEMS = 32_000_000
# Lowering the support threshold by more than this fraction would produce too many candidate patterns.
_MAX_THRESHOLD_REDUCTION = 0.2


def sequence_profile(baskets: DataFrame) -> DataFrame:
    """Return sequence, itemset and item counts and their ratios. Empty itemsets are included."""
    return baskets.agg(
        F.count_distinct("owner").alias("n_sequences"),
        F.count("*").alias("n_itemsets"),
        F.coalesce(F.sum(F.size("items")), F.lit(0)).alias("n_items"),
    ).withColumns(
        {
            "itemsets_per_sequence": F.try_divide("n_itemsets", "n_sequences"),
            "items_per_itemset": F.try_divide("n_items", "n_itemsets"),
        }
    )


def _mine_with_prefixspan(
    baskets: DataFrame, order_by: Sequence[str], prefix_span: PrefixSpan
) -> DataFrame:
    non_empty_basket = F.when(F.size("items") > 0, F.struct(*order_by, "items"))
    sequences = (
        baskets.repartition(get_parallelism(baskets.sparkSession), "owner")
        .groupBy("owner")
        .agg(F.sort_array(F.collect_list(non_empty_basket))["items"].alias("sequence"))
    )
    patterns = prefix_span.findFrequentSequentialPatterns(sequences)
    sorted_itemsets = F.transform("sequence", lambda items: F.sort_array(items))
    return patterns.select(sorted_itemsets, "freq").toDF("pattern", "n_sequences")


def _extend_matches(matches: DataFrame, baskets: DataFrame) -> DataFrame:
    """Extend each owner's patterns by one item, either as a new itemset or within the last itemset.

    A match consists of an owner, a pattern, and ``ends_at``, the position of the earliest basket that
    completes it. The large join carries match IDs instead of full patterns, which are rebuilt after
    the aggregation.
    """
    matches = checkpoint(
        matches.withColumn("match_no", F.monotonically_increasing_id())
    )
    probes = matches.selectExpr(
        "match_no", "owner", "ends_at", "element_at(pattern, -1) AS last_set"
    )
    contains_last_set = "size(array_except(last_set, items)) = 0"
    earliest_positions = (
        many_to_many_join(
            probes, baskets, "owner", "match_no", "position", slice_rows=5000
        )
        .filter("position >= ends_at")
        .selectExpr(
            "*", f"if({contains_last_set}, array_max(last_set), NULL) AS grows_above"
        )
        .withColumn("item", F.explode("items"))
        .groupBy("match_no", "item")
        .agg(
            F.expr("min(position) FILTER (WHERE position > ends_at) AS as_new_set"),
            F.expr("min(position) FILTER (WHERE item > grows_above) AS in_last_set"),
        )
    )
    sequence_extension = "pattern || array(array(item))"
    itemset_extension = "slice(pattern, 1, size(pattern) - 1) || array(element_at(pattern, -1) || array(item))"
    extensions = f"arrays_zip(array({sequence_extension}, {itemset_extension}), array(as_new_set, in_last_set))"
    return (
        matches.join(earliest_positions, "match_no")
        .selectExpr("owner", f"inline({extensions})")
        .toDF("owner", "pattern", "ends_at")
        .filter(F.isnotnull("ends_at"))
    )


def _mine_with_joins(
    baskets: DataFrame,
    order_by: Sequence[str],
    min_sequences: int,
    max_items: int,
    extra_counts: DataFrame | None,
) -> DataFrame:
    """Grow patterns one item at a time using joins, without collecting a sequence into one row.

    ``extra_counts`` holds pattern counts from other sequences, which are added to those from ``baskets``.
    """

    def find_frequent_patterns(matches: DataFrame, n_items: int) -> DataFrame:
        counts = matches.select("pattern", F.lit(1).alias("n_sequences"))
        if extra_counts is not None:
            counts = counts.union(
                extra_counts.filter(F.size(F.flatten("pattern")) == n_items)
            )
        totals = counts.groupBy("pattern").agg(
            F.sum("n_sequences").alias("n_sequences")
        )
        return checkpoint(totals.filter(F.col("n_sequences") >= min_sequences))

    purchases = with_global_row_number(
        baskets.select("owner", *order_by, "items"), order_by, "position"
    ).select("owner", "position", F.explode("items").alias("item"))
    matches = checkpoint(
        purchases.groupBy("owner", "item")
        .agg(F.min("position").alias("ends_at"))
        .selectExpr("owner", "array(array(item)) AS pattern", "ends_at")
    )
    levels = [find_frequent_patterns(matches, 1)]
    frequent_items = levels[0].selectExpr("pattern[0][0] AS item")
    pruned_baskets = checkpoint(
        size_aware_lookup_join(purchases, frequent_items, ["item"], "left_semi")
        .groupBy("owner", "position")
        .agg(F.collect_list("item").alias("items"))
    )
    while len(levels) < max_items and not levels[-1].isEmpty():
        frequent_matches = lookup_join(matches, levels[-1], ["pattern"], "left_semi")
        matches = checkpoint(_extend_matches(frequent_matches, pruned_baskets))
        levels.append(find_frequent_patterns(matches, len(levels) + 1))
    return union_all(levels)


def frequent_sequences(
    baskets: DataFrame,
    order_by: Sequence[str],
    min_support: float,
    max_items: int = 10,
    max_local_items: int = MAX_LOCAL_ITEMS,
    max_sequence_items: int = MAX_SEQUENCE_ITEMS,
) -> DataFrame:
    """Return ``(pattern, n_sequences)`` for patterns of up to ``max_items`` items that meet ``min_support``.

    MLlib's PrefixSpan needs each sequence in one row, and processes a prefix in a single task once its
    projected database has at most ``max_local_items`` items. Sequences longer than ``max_sequence_items``
    are mined with joins instead. The rest are mined with the threshold lowered by the number of long
    sequences, so that no pattern is missed, and the two counts are summed.
    """
    require_positive(max_items=max_items)
    length_flags = baskets.groupBy("owner").agg(
        (F.sum(F.size("items")) > max_sequence_items).alias("is_long")
    )
    n_sequences, n_long = length_flags.agg(F.count("*"), F.count_if("is_long")).first()
    min_sequences = min_count(min_support, n_sequences)
    if not n_sequences or n_long > min_sequences * _MAX_THRESHOLD_REDUCTION:
        return _mine_with_joins(baskets, order_by, min_sequences, max_items, None)

    prefix_span = PrefixSpan(
        minSupport=count_to_support(min_sequences - n_long, n_sequences - n_long),
        maxPatternLength=max_items,
        maxLocalProjDBSize=max_local_items,
    )
    if not n_long:
        return _mine_with_prefixspan(baskets, order_by, prefix_span)
    flagged_df = size_aware_lookup_join(
        baskets, length_flags.filter("is_long"), ["owner"], "left"
    )
    short_counts = checkpoint(
        _mine_with_prefixspan(
            flagged_df.filter(F.isnull("is_long")), order_by, prefix_span
        )
    )
    return _mine_with_joins(
        flagged_df.filter("is_long"), order_by, min_sequences, max_items, short_counts
    )
