"""A fixed-size blocked Bloom filter for prefiltering wide rows without shuffling them.

Each member sets three bits in one of a fixed number of 64-bit words. Only those words are
broadcast, regardless of the member count; adding members only raises the false positive rate.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOOM_FILTER_WORDS = 1 << 20

_HASH_BIT_SHIFTS = (46, 52, 58)


def _word_index_and_mask(key_hash: Column, n_words: int) -> tuple[Column, Column]:
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _HASH_BIT_SHIFTS
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return F.pmod(key_hash, F.lit(n_words)), reduce(
        lambda left, right: left.bitwiseOR(right), bit_masks
    )


def _build_bloom_filter(
    members: DataFrame, key_hash: Column, n_words: int
) -> DataFrame:
    word_index, mask = _word_index_and_mask(key_hash, n_words)
    return members.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )


def flag_possible_members(
    df: DataFrame,
    members: DataFrame,
    key: str,
    flag_col: str,
    n_words: int = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Add a boolean column that is true for every non-null ``key`` in ``members``, with occasional false positives."""
    word_index, mask = _word_index_and_mask(F.xxhash64(key), n_words)
    return (
        df.join(
            F.broadcast(_build_bloom_filter(members, F.xxhash64(key), n_words)),
            word_index == F.col("sieve_word"),
            "left",
        )
        .withColumn(
            flag_col,
            F.col(key).isNotNull()
            & F.col("sieve_bits").bitwiseAND(mask).eqNullSafe(mask),
        )
        .drop("sieve_word", "sieve_bits")
    )


def bloom_anti_join(df: DataFrame, members: DataFrame, key: str) -> DataFrame:
    """Perform an exact anti-join, shuffling only the rows flagged by the Bloom filter. Both inputs are read twice."""
    flagged = flag_possible_members(df, members, key, "flagged")
    false_positives = flagged.filter("flagged").join(members, key, "left_anti")
    return flagged.filter("NOT flagged").unionByName(false_positives).drop("flagged")


def collect_bloom_filter(
    members: DataFrame, hash_col: str, n_words: int = BLOOM_FILTER_WORDS
) -> np.ndarray:
    """Build a Bloom filter from a column of 64-bit hashes and collect it for ``probe_bloom_filter``."""
    nonzero_words = _build_bloom_filter(members, F.col(hash_col), n_words).toArrow()
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[nonzero_words["sieve_word"].to_numpy()] = nonzero_words[
        "sieve_bits"
    ].to_numpy()
    return bloom_filter


def probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the Bloom filter."""
    indices = np.arange(len(hashes))
    words = bloom_filter[hashes % len(bloom_filter)]
    for shift in _HASH_BIT_SHIFTS:
        hits = np.flatnonzero(words >> (hashes >> shift & 63) & 1)
        indices = indices[hits]
        words = words[hits]
        hashes = hashes[hits]
    return indices
