"""Generators for random documents, sentences, baskets and sequences."""

import math

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.draws import Draws
from millrace.functions.numeric import array_of
from millrace.generators.rows import row_ids
from millrace.options import require_positive

# Probability that a sentence ends before each word, and stddev of the step between consecutive word ids.
_STOP_PROBABILITY = 1 / 16
_STEP_STDDEV = 10
# List sizes are binomial with this success probability; an item is n_items * u ** _ITEM_SKEW for uniform u.
_SIZE_PROBABILITY = 0.1
_ITEM_SKEW = 0.1


def term_counts(
    spark: SparkSession,
    n_documents: int,
    n_terms: int = 10_000,
    length: int = 100,
    seed: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """Generate documents of ``length`` uniformly sampled terms, as sorted distinct ``terms`` with counts."""
    require_positive(n_terms=n_terms, length=length)
    sampler = Draws(seed).child("documents")
    sampled_terms = array_of(
        length, lambda i: f"int({sampler.integer(n_terms, 'term', 'row_id', i)})"
    )
    run_ends = f"filter(sequence(1, {length}), n -> NOT get(drawn, n) <=> drawn[n - 1])"
    return (
        row_ids(spark, n_documents, length, partitions)
        .selectExpr("row_id AS doc_no", f"sort_array({sampled_terms}) AS drawn")
        .selectExpr("*", f"{run_ends} AS run_ends")
        .selectExpr(
            "doc_no",
            "array_distinct(drawn) AS terms",
            "transform(run_ends, (n, i) -> n - coalesce(get(run_ends, i - 1), 0)) AS term_counts",
        )
    )


def sentences(
    spark: SparkSession,
    n_sentences: int,
    n_words: int = 10_000,
    seed: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """Generate random walks over word ids modulo ``n_words``, as string arrays.

    Sentence lengths follow a geometric distribution and may be 0.
    """
    require_positive(n_words=n_words)
    sampler = Draws(seed).child("sentences")
    length = f"int(ln(1 - {sampler.uniform('length', 'row_id')}) / {math.log1p(-_STOP_PROBABILITY)!r}D)"
    steps = array_of(
        length, lambda i: f"{_STEP_STDDEV} * {sampler.normal('step', 'row_id', i)}"
    )
    start = f"array({sampler.integer(n_words, 'start', 'row_id')})"
    append_next_id = f"(ids, step) -> ids || array(pmod(bigint(element_at(ids, -1) + step), {n_words}))"
    drop_start_id = "ids -> cast(slice(ids, 2, size(ids)) AS array<string>)"
    return row_ids(
        spark, n_sentences, int(1 / _STOP_PROBABILITY), partitions
    ).selectExpr(
        "row_id",
        f"aggregate({steps}, {start}, {append_next_id}, {drop_start_id}) AS words",
    )


def _random_size_sql(sampler: Draws, mean: float, name: str, *keys: str) -> str:
    return sampler.binomial(
        round(mean / _SIZE_PROBABILITY), _SIZE_PROBABILITY, name, *keys
    )


def _item_set_sql(sampler: Draws, n_items: int, size: str, *keys: str) -> str:
    def item_sql(i: str) -> str:
        skewed_sample = f"pow({sampler.uniform('item', *keys, i)}, {_ITEM_SKEW}D)"
        return f"least(int({n_items} * {skewed_sample}), {n_items - 1})"

    return f"sort_array(array_distinct({array_of(size, item_sql)}))"


def baskets(
    spark: SparkSession,
    n_baskets: int,
    n_items: int = 1000,
    mean_size: float = 10,
    seed: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """Generate baskets of distinct items, skewed toward high item codes. Empty baskets are dropped."""
    require_positive(n_items=n_items, mean_size=mean_size)
    sampler = Draws(seed).child("baskets")
    return (
        row_ids(spark, n_baskets, math.ceil(mean_size), partitions)
        .selectExpr(
            "row_id",
            f"{_random_size_sql(sampler, mean_size, 'size', 'row_id')} AS n_draws",
        )
        .filter("n_draws > 0")
        .selectExpr(
            "row_id",
            f"{_item_set_sql(sampler, n_items, 'n_draws', 'row_id')} AS item_codes",
        )
    )


def sequences(
    spark: SparkSession,
    n_sequences: int,
    n_items: int = 500,
    mean_length: float = 5,
    mean_set_size: float = 2,
    seed: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """Generate sequences of skewed itemsets. Empty itemsets are kept; zero-length sequences are dropped."""
    require_positive(
        n_items=n_items, mean_length=mean_length, mean_set_size=mean_set_size
    )
    sampler = Draws(seed).child("sequences")

    def sequence_element_sql(set_index: str) -> str:
        size = _random_size_sql(sampler, mean_set_size, "size", "row_id", set_index)
        return _item_set_sql(sampler, n_items, size, "row_id", set_index)

    return (
        row_ids(spark, n_sequences, math.ceil(mean_length * mean_set_size), partitions)
        .selectExpr(
            "row_id",
            f"{_random_size_sql(sampler, mean_length, 'length', 'row_id')} AS n_sets",
        )
        .filter("n_sets > 0")
        .selectExpr(
            "row_id",
            f"{array_of('n_sets', sequence_element_sql, 'set_no')} AS itemsets",
        )
    )
