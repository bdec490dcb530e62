"""A distributed suffix array and longest common prefix (LCP) array, using only built-in Spark functions.

The input is any number of concatenated sequences, with one row per symbol: its zero-based position
``at``, the ``symbol`` as an integer less than the row count, the ``length`` of its sequence, and the
number of symbols ``remaining``, including itself. Suffixes never cross sequence boundaries.
"""

from collections.abc import Callable, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join, union_all
from millrace.operators.ordering import with_global_row_number
from millrace.session import release_unused_resources
from millrace.storage.scratch import stored


def _choose_slice_size(symbols: DataFrame) -> int:
    """Return a slice size of about sqrt(n), balancing rows per slice against slices per group."""
    return isqrt(symbols.count()) + 1


def _with_running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    value_col: str,
    agg_fn: Callable[[str], Column],
    slice_size: int,
) -> DataFrame:
    """Replace ``value_col`` with its running aggregate per group, ordered by distinct integer positions.

    Each window partition holds up to ``slice_size`` positions of a group, preceded by one carry-in row
    with the aggregate of all earlier slices.
    """

    def aggregate_over_window(
        partition_cols: Sequence[str], order_col: str, frame_end: int
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return agg_fn(value_col).over(window)

    df = df.withColumn("slice", F.expr(f"{position_col} div {slice_size}"))
    slice_totals = df.groupBy(*group_cols, "slice").agg(
        agg_fn(value_col).alias(value_col)
    )
    carry_in = slice_totals.withColumn(
        value_col, aggregate_over_window(group_cols, "slice", -1)
    ).filter(F.col(value_col).isNotNull())
    return (
        df.unionByName(carry_in, allowMissingColumns=True)
        .withColumn(
            value_col, aggregate_over_window([*group_cols, "slice"], position_col, 0)
        )
        .filter(F.col(position_col).isNotNull())
        .drop("slice")
    )


def _refine_ranks(suffixes: DataFrame, slice_size: int) -> DataFrame:
    """Break ties between suffixes of equal ``rank`` using ``next``.

    A rank is the number of smaller suffixes, so splitting a bucket does not affect ranks outside it.
    ``parted`` records the ``depth`` up to which the suffixes on both sides of the new boundary were equal.
    """
    buckets = (
        suffixes.groupBy("rank", "next")
        .agg(F.count("*").alias("size"))
        .withColumn("until", F.col("size"))
    )
    buckets = _with_running_aggregate(
        buckets, ["rank"], "next", "until", F.sum, slice_size
    )
    rank_offsets = buckets.filter("until > size").select(
        "rank", "next", F.expr("until - size").alias("move")
    )
    updates = {
        "rank": F.expr("rank + coalesce(move, 0)"),
        "parted": F.expr("if(move IS NULL, parted, depth)"),
    }
    return stored(
        lookup_join(suffixes, rank_offsets, ["rank", "next"], "left")
        .withColumns(updates)
        .drop("next", "move")
    )


def _rank_suffixes(symbols: DataFrame, slice_size: int) -> DataFrame:
    """Rank suffixes by prefix doubling. Later iterations skip sequences whose suffixes are fully compared.

    The depth is a column rather than a literal so that every iteration reuses the same generated code.
    """
    max_length = symbols.agg(F.max("length")).first()[0] or 1
    unranked = symbols.selectExpr(
        "*", "0L AS rank", "0 AS parted", "0 AS depth", "symbol AS next"
    )
    ranked = _refine_ranks(unranked, slice_size)
    finished = []
    for _ in range((max_length - 1).bit_length()):
        ranked = ranked.withColumn("depth", F.expr("greatest(2 * depth, 1)"))
        finished.append(ranked.filter("length < depth"))
        next_ranks = ranked.filter("length - remaining >= depth").selectExpr(
            "at - depth AS at", "rank AS next"
        )
        rank_pairs = (
            ranked.filter("length >= depth")
            .join(next_ranks, "at", "left")
            .fillna({"next": -1})
        )
        ranked = _refine_ranks(rank_pairs, slice_size)
        release_unused_resources(symbols.sparkSession)
    return union_all([*finished, ranked])


def _find_first_mismatches(pairs: DataFrame, symbols: DataFrame) -> DataFrame:
    """Find the first offset in ``[parted, bound)`` at which each suffix differs from its neighbour."""
    probes = pairs.select(
        "at",
        "neighbour",
        F.explode(F.sequence("parted", F.col("bound") - 1)).alias("offset"),
    )
    for side in ("at", "neighbour"):
        lookup = symbols.select(
            F.col("at").alias("probe"), F.col("symbol").alias(f"{side}_symbol")
        )
        probes = probes.withColumn("probe", F.col(side) + F.col("offset")).join(
            lookup, "probe"
        )
    return (
        probes.filter("at_symbol != neighbour_symbol")
        .groupBy("at")
        .agg(F.min("offset").alias("difference"))
    )


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Return each suffix's position ``at``, sorted index ``slot``, preceding ``neighbour`` and their ``lcp``.

    Ties are broken by position. If a suffix and its neighbour are preceded by the same symbol, their
    LCP is reducible: it ends where that of the suffix at ``at - 1`` does. Only irreducible pairs are
    compared, for O(n log n) symbol comparisons in total (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    symbols, slice_size = symbols.select(
        "at", "symbol", "length", "remaining"
    ), _choose_slice_size(symbols)
    prev_symbols = symbols.filter("remaining > 1").select(
        (F.col("at") + 1).alias("at"), F.col("symbol").alias("follows")
    )
    sorted_suffixes = with_global_row_number(
        _rank_suffixes(symbols, slice_size).join(prev_symbols, "at", "left"),
        ["rank", "at"],
        "slot",
    )
    predecessors = sorted_suffixes.selectExpr(
        "slot + 1 AS slot", "struct(at, rank, remaining, follows) AS above"
    )
    min_length = F.least("remaining", "above.remaining")
    same_rank = F.col("rank") == F.col("above.rank")
    pairs = stored(
        sorted_suffixes.join(predecessors, "slot", "left").select(
            "at",
            "slot",
            F.col("above.at").alias("neighbour"),
            (F.col("at") + F.col("remaining")).alias("sequence"),
            F.when(same_rank, min_length).otherwise(F.col("parted")).alias("parted"),
            F.when(same_rank, min_length)
            .otherwise(F.least(min_length, F.expr("greatest(2 * parted - 1, 0)")))
            .alias("bound"),
            F.coalesce(F.col("follows") == F.col("above.follows"), F.lit(False)).alias(
                "implied"
            ),
        )
    )
    mismatches = _find_first_mismatches(
        pairs.filter("NOT implied AND parted < bound"), symbols
    )
    prefix_end = F.expr("at + if(implied, 0, coalesce(difference, bound))")
    lcp_ends = pairs.join(mismatches, "at", "left").withColumn("prefix_end", prefix_end)
    lcp_ends = _with_running_aggregate(
        lcp_ends, ["sequence"], "at", "prefix_end", F.max, slice_size
    )
    return lcp_ends.select(
        "at", "slot", "neighbour", (F.col("prefix_end") - F.col("at")).alias("lcp")
    )


def find_repeated_substrings(symbols: DataFrame) -> DataFrame:
    """Find the suffixes whose first ``need`` symbols also occur at an earlier position.

    Returns each suffix's position ``at``, the ``first`` occurrence and their ``shared`` prefix length.
    The input column ``need`` is the minimum match length. It must depend only on those symbols; null
    means the suffix is too short. Suffixes with the same prefix form a suffix array interval in which
    every ``lcp`` is at least ``need``. A suffix's shared length is the minimum ``lcp`` between it and
    the interval's earliest occurrence.
    """
    slice_size = _choose_slice_size(symbols)
    entries = stored(
        build_suffix_array(symbols).join(symbols.select("at", "symbol", "need"), "at")
    )
    entries = entries.withColumn("interval", F.expr("if(lcp >= need, 0, slot)"))
    entries = stored(
        _with_running_aggregate(
            entries, ["symbol"], "slot", "interval", F.max, slice_size
        )
    )
    first_occurrences = entries.groupBy("interval").agg(
        F.min("at").alias("first"), F.min_by("slot", "at").alias("origin")
    )
    lcp_by_distance = lookup_join(
        entries.filter("slot != `interval`"), first_occurrences, ["interval"]
    ).select(
        "first",
        F.expr("slot > origin").alias("below"),
        F.expr("abs(slot - origin)").alias("distance"),
        F.expr("if(slot > origin, at, neighbour)").alias("at"),
        F.col("lcp").alias("shared"),
    )
    repeats = _with_running_aggregate(
        stored(lcp_by_distance),
        ["first", "below"],
        "distance",
        "shared",
        F.min,
        slice_size,
    )
    return repeats.select("at", "first", "shared")
