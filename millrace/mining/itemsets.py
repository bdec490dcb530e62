"""Frequent itemset mining over baskets with an ``items`` array column."""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.linalg.batches import reduce_batches
from millrace.operators.caching import materialized
from millrace.operators.partitioning import repartition_small_scan
from millrace.operators.projection import with_columns_computed_once
from millrace.options import require_fraction
from millrace.session import create_small_dataframe

# All candidates of a given size are broadcast to every task, which returns a count for each.
MAX_CANDIDATES = 1_000_000
_CANDIDATE_BATCH_SIZE = 512


def to_itemset(codes: Column) -> Column:
    """Return the distinct non-null codes in ascending order. A null array becomes an empty itemset."""
    return F.coalesce(
        F.sort_array(F.array_except(codes, F.array(F.lit(None)))), F.array()
    )


def min_count(min_support: float, n_rows: int) -> int:
    """Convert ``min_support`` to a minimum row count with exact arithmetic, as 0.07 * 100 > 7 in doubles."""
    require_fraction(min_support=min_support)
    return max(1, math.ceil(Fraction(str(min_support)) * n_rows))


def count_to_support(count: int, n_rows: int) -> float:
    """Return a support fraction for which MLlib's ``ceil(support * n_rows)`` is exactly ``count``."""
    return (count - 0.5) / n_rows


def basket_profile(baskets: DataFrame) -> DataFrame:
    """Compute the number of non-empty baskets, their total item count, and their mean size."""
    size = F.size("items")
    return baskets.agg(
        F.count_if(size > 0).alias("n_baskets"),
        F.coalesce(F.sum(size), F.lit(0)).alias("n_items"),
    ).withColumn("mean_size", F.try_divide("n_items", "n_baskets"))


def _generate_candidates(frequent: Sequence[tuple]) -> Iterator[tuple]:
    """Given sorted frequent k-itemsets, yield the (k+1)-itemsets whose k-subsets are all frequent."""
    frequent_lookup = set(frequent)
    for prefix, group in groupby(frequent, key=lambda items: items[:-1]):
        for suffix in combinations([items[-1] for items in group], 2):
            if frequent_lookup.issuperset(
                combinations(prefix + suffix, len(prefix) + 1)
            ):
                yield prefix + suffix


def _count_candidates(baskets: DataFrame, candidates: Sequence[tuple]) -> list[int]:
    """Count the baskets containing each candidate by intersecting per-item bitmaps in each batch."""
    items, encoded_candidates = np.unique(candidates, return_inverse=True)
    candidates_bc = baskets.sparkSession.sparkContext.broadcast(
        (items, encoded_candidates.astype(np.int32))
    )

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        target_items, itemsets = candidates_bc.value
        batch_items = batch["items"].flatten()
        item_indices = pc.index_in(
            batch_items, pa.array(target_items).cast(batch_items.type)
        ).fill_null(len(target_items))
        membership = np.zeros(
            (len(target_items) + 1, math.ceil(batch.num_rows / 64) * 64), bool
        )
        membership[
            item_indices.to_numpy(), batch["items"].value_parent_indices().to_numpy()
        ] = True
        bitmaps = np.packbits(membership, axis=1).view(np.uint64)
        chunks = np.array_split(
            itemsets, math.ceil(len(itemsets) / _CANDIDATE_BATCH_SIZE)
        )
        intersections = (np.bitwise_and.reduce(bitmaps[chunk.T]) for chunk in chunks)
        return np.concatenate(
            [
                np.bitwise_count(intersection).sum(axis=1)
                for intersection in intersections
            ]
        )

    counts = reduce_batches(baskets, count_batch, np.add)
    candidates_bc.unpersist()
    return counts.tolist()


def _mine_with_apriori(
    baskets: DataFrame, min_baskets: int, max_candidates: int
) -> dict[tuple, int] | None:
    """Run Apriori with one pass per itemset size. Return None if it would exceed ``max_candidates``."""
    item_counts = (
        baskets.select(F.explode("items"))
        .groupBy("col")
        .count()
        .filter(F.col("count") >= min_baskets)
    )
    level = {(item,): count for item, count in item_counts.take(max_candidates + 1)}
    itemsets = dict(level)
    while candidates := list(
        islice(_generate_candidates(sorted(level)), max_candidates + 1)
    ):
        if len(itemsets) + len(candidates) > max_candidates:
            return None
        candidate_counts = zip(candidates, _count_candidates(baskets, candidates))
        level = {
            candidate: count
            for candidate, count in candidate_counts
            if count >= min_baskets
        }
        itemsets |= level
    return itemsets


def frequent_itemsets(
    baskets: DataFrame, min_support: float, max_candidates: int = MAX_CANDIDATES
) -> DataFrame:
    """Return ``(items, n_baskets)`` for every itemset that meets ``min_support`` among non-empty baskets.

    The number of candidates depends on the support threshold rather than the number of baskets. Up to
    ``max_candidates``, Apriori counts them within each partition without shuffling baskets. Beyond
    that, MLlib's FP-growth finds the same itemsets; it needs no candidates but is far slower per basket.
    """
    require_fraction(min_support=min_support)
    items_df = with_columns_computed_once(baskets, basket=F.col("items")).select(
        F.col("basket").alias("items")
    )
    with materialized(items_df.filter(F.size("items") > 0)) as non_empty:
        min_baskets = min_count(min_support, non_empty.n_rows)
        itemsets = _mine_with_apriori(non_empty.rows, min_baskets, max_candidates)
    if itemsets is not None:
        return create_small_dataframe(
            baskets.sparkSession,
            itemsets.items(),
            f"{items_df.schema.toDDL()}, n_baskets bigint",
        )
    model = FPGrowth(
        itemsCol="items", minSupport=count_to_support(min_baskets, non_empty.n_rows)
    ).fit(repartition_small_scan(non_empty.rows))
    return model.freqItemsets.select(F.sort_array("items"), "freq").toDF(
        "items", "n_baskets"
    )
