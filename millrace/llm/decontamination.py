"""Detection of benchmark contamination in training documents using spaced seeds.

A seed is the hash of the words that a mask selects, so it tolerates substitutions at the positions
that the mask ignores. Benchmark seeds are joined with document seeds, and the words around each
hit are compared. The masks are lossless: every qualifying overlap contains a hit.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import list_array, map_texts
from millrace.llm.columns import join_findings, document_key
from millrace.llm.sieve import (
    BLOOM_FILTER_WORDS,
    collect_bloom_filter,
    probe_bloom_filter,
    bloom_anti_join,
)
from millrace.llm.words import combine_hashes, split_normalized_words
from millrace.storage.scratch import stored

# Padding value for positions beyond either end of a text. It never counts as a match.
_NO_WORD = 0
# Kept small because every word in a slice can be a hit, each with its own context array.
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class SpacedSeeds:
    """Spaced seed configuration for overlap detection.

    An overlap is a ``window`` of aligned words of which at most ``substitutions`` differ or are missing.
    A mask selects the words at the positions set to 1.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")

    def __post_init__(self) -> None:
        if (
            not all(mask[0] == mask[-1] == "1" for mask in self.masks)
            or not 0 <= self.margin <= 63 - self.window
        ):
            raise ValueError(
                "masks start and end with 1 and fit the window, whose context must fit 63 words"
            )
        placements = [
            {start + pos for pos in self.kept_places(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {substituted}"
                )

    @staticmethod
    def kept_places(mask: str) -> list[int]:
        return [pos for pos, bit in enumerate(mask) if bit == "1"]

    @property
    def margin(self) -> int:
        """The maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def _extract_seeds(
    seeds: SpacedSeeds, sieve: Broadcast | None, texts: pa.Array, keys: pa.Array
) -> list:
    """Return columns with each seed's key, hash, word position, text word count and context word hashes."""
    words = split_normalized_words(texts)
    hashes = np.append(words.hashes(), [_NO_WORD] * seeds.window)
    row_ids = words.owners()
    seed_hashes, seed_positions = [], []
    for mask in seeds.masks:
        mask_hashes = combine_hashes(
            hashes[pos:][: len(row_ids)] for pos in seeds.kept_places(mask)
        ) + int(mask, 2)
        positions = (
            probe_bloom_filter(sieve.value, mask_hashes)
            if sieve
            else np.arange(len(mask_hashes))
        )
        positions = positions[
            positions + len(mask) <= words.offsets[row_ids[positions] + 1]
        ]
        seed_hashes.append(mask_hashes[positions])
        seed_positions.append(positions)

    positions = np.concatenate(seed_positions)
    start = words.offsets[row_ids[positions]]
    end = words.offsets[row_ids[positions] + 1]
    context_indices = positions[:, None] + np.arange(-seeds.margin, seeds.window)
    context = hashes[context_indices]
    context[(context_indices < start[:, None]) | (context_indices >= end[:, None])] = (
        _NO_WORD
    )
    contexts = list_array(
        context.ravel(), np.arange(len(positions) + 1) * context.shape[1]
    )
    return [
        keys.take(row_ids[positions]),
        np.concatenate(seed_hashes),
        positions - start,
        end - start,
        contexts,
    ]


def _seed_rows(
    df: DataFrame, key: Column, seeds: SpacedSeeds, sieve: Broadcast | None = None
) -> DataFrame:
    (field,) = df.select(key).schema
    schema = f"{field.name} {field.dataType.simpleString()}, seed long, word int, n_words int, context array<long>"
    return map_texts(
        df, partial(_extract_seeds, seeds, sieve), schema, key, slice_bytes=_SLICE_BYTES
    )


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Keep the hits that lie in an overlap and return the matching word range per document and item."""

    def combine_bits(bits: list[Column]) -> Column:
        return reduce(
            lambda left, right: left.bitwiseOR(right),
            (bit.otherwise(0).cast("long") for bit in bits),
        )

    def matches_at(pos: int) -> Column:
        word = F.col("context")[pos]
        return (word == F.col("item_context")[pos]) & (word != _NO_WORD)

    def bit_length(bits: Column) -> Column:
        return F.length(F.bin(bits))

    match_bits = combine_bits(
        [
            F.when(matches_at(pos), 1 << pos)
            for pos in range(seeds.margin + seeds.window)
        ]
    )
    windows = (
        F.col("agreement").bitwiseAND((1 << seeds.window) - 1 << start)
        for start in range(seeds.margin + 1)
    )
    overlap = combine_bits(
        [F.when(F.bit_count(window) >= F.col("required"), window) for window in windows]
    )
    bits = F.col("overlap")
    context_start = F.col("word") - seeds.margin
    return (
        hits.withColumn("agreement", match_bits)
        .withColumn("overlap", overlap)
        .groupBy("doc", "item_id")
        .agg(
            F.min(
                F.when(
                    bits != 0, context_start + bit_length(bits.bitwiseAND(-bits)) - 1
                )
            ).alias("start_word"),
            F.max(F.when(bits != 0, context_start + bit_length(bits))).alias(
                "end_word"
            ),
        )
        .filter("start_word IS NOT NULL")
    )


def _overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds, sieve_words: int
) -> DataFrame:
    """Return the ``doc`` key and ``overlaps`` of each contaminated document."""
    min_matches = F.least("n_words", F.lit(seeds.window - seeds.substitutions)).alias(
        "required"
    )
    item_seeds = stored(
        _seed_rows(benchmark, F.col("item_id"), seeds)
        .groupBy("seed", F.col("context").alias("item_context"), min_matches)
        .agg(F.min("item_id").alias("item_id"))
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        collect_bloom_filter(item_seeds, "seed", sieve_words)
    )
    hits = _seed_rows(docs, document_key().alias("doc"), seeds, bloom_filter).join(
        item_seeds, "seed"
    )
    sorted_overlaps = F.sort_array(
        F.collect_list(F.struct("item_id", "start_word", "end_word"))
    )
    return stored(
        _verify_hits(hits, seeds).groupBy("doc").agg(sorted_overlaps.alias("overlaps"))
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds | None = None,
    sieve_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add ``overlaps`` with the items of ``benchmark`` (``item_id``, ``text``) and a ``contaminated`` flag.

    There is one ``(item_id, start_word, end_word)`` per item, giving a 0-based, end-exclusive word
    range. If several items have the same context around a hit, only the smallest id is reported.
    Case and punctuation are ignored. An item too short for an overlap matches where all its words
    occur, unless it is shorter than every mask. Only seeds that pass a Bloom filter of size
    ``sieve_words`` are shuffled, so the benchmark can be any size.

    Null and empty texts never match, and an empty benchmark flags nothing. Ids may be null or
    duplicated; each row is evaluated on its own text and keeps its other columns. Existing columns
    with the two output names are replaced.
    """
    overlaps = _overlaps(docs, benchmark, seeds or SpacedSeeds(), sieve_words)
    return join_findings(docs, overlaps, "overlaps").withColumn(
        "contaminated", F.size("overlaps") > 0
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns regardless of name.

    A Bloom filter of the contaminated keys is applied at the scan, so only the few texts that pass it are shuffled.
    """
    contaminated = _overlaps(
        docs, benchmark, seeds or SpacedSeeds(), BLOOM_FILTER_WORDS
    ).select("doc")
    keyed_docs = docs.select(document_key().alias("doc"), F.struct("*").alias("row"))
    return bloom_anti_join(keyed_docs, contaminated, "doc").select("row.*")
