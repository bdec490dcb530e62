"""Trigram extraction and shard routing.

Trigrams are stored in reverse order: the current token, the previous token, and the one before
that. The first two form the shard key.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from millrace.llm.batches import lengths_to_offsets, run_starts
from millrace.llm.ngram_trie import is_long, sorting_order
from millrace.llm.parcels import pack_messages
from millrace.llm.words import TokenizedTexts, combine_hashes, split_words

SHARD_PAYLOAD_SCHEMA = "shard int, parcel binary"

# Sentinel hash for the end-of-text token. It also serves as the context of a text's first token.
END = -1


def split_tokens(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words and append the ``END`` token."""
    words = split_words(texts)
    index = np.insert(words.index, words.offsets[1:], len(words.distinct))
    return TokenizedTexts(
        np.append(words.distinct, END),
        index,
        lengths_to_offsets(np.diff(words.offsets) + 1),
    )


@dataclass(frozen=True)
class WordDictionary:
    """Short codes and counts for the most frequent words. Other words use their hash as their code."""

    arrays: Broadcast

    @staticmethod
    def arrange(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Build the arrays to broadcast: sorted hashes, their codes, and counts indexed by code."""
        frequency_order = np.lexsort((hashes, -counts))
        codes = np.argsort(hashes[frequency_order])
        return (
            hashes[frequency_order][codes],
            codes.astype(np.int32),
            counts[frequency_order],
        )

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        known_hashes, codes, _ = self.arrays.value
        if not len(known_hashes):
            return hashes
        # Search in sorted order for CPU cache locality.
        order = np.argsort(hashes)
        positions = np.empty(len(hashes), np.intp)
        positions[order] = np.minimum(
            np.searchsorted(known_hashes, hashes[order]), len(known_hashes) - 1
        )
        return np.where(known_hashes[positions] == hashes, codes[positions], hashes)

    def counts(self, codes: np.ndarray) -> np.ndarray:
        """Look up the count for each short code, returning 0 for long (hash) codes."""
        counts = np.zeros(len(codes), np.int64)
        is_short = ~is_long(codes)
        counts[is_short] = self.arrays.value[2][codes[is_short]]
        return counts


def _build_trigrams(tokens: np.ndarray) -> list[np.ndarray]:
    """Build the three trigram columns from concatenated texts in any token encoding."""
    previous = np.roll(tokens, 1)
    end_token = tokens[-1]
    return [
        tokens,
        previous,
        np.where(previous == end_token, end_token, np.roll(previous, 1)),
    ]


@dataclass(frozen=True)
class ShardRouter:
    dictionary: WordDictionary
    n_shards: int

    def _shards(self, tokens: TokenizedTexts) -> np.ndarray:
        hashes = tokens.hashes()
        return combine_hashes([hashes, np.roll(hashes, 1)]) % self.n_shards

    def counted_parcels(self, texts: pa.Array) -> tuple:
        """Pack the distinct trigrams and their counts into ``SHARD_PAYLOAD_SCHEMA`` columns."""
        tokens = split_tokens(texts)
        trigrams = np.stack(_build_trigrams(tokens.index))
        order = sorting_order(trigrams)
        trigrams = trigrams.take(order, axis=1)
        group_starts = run_starts(*trigrams)
        codes = self.dictionary.encode(tokens.distinct).take(
            trigrams.take(group_starts, axis=1)
        )
        counts = np.diff(group_starts, append=len(order))
        return pack_messages(
            self._shards(tokens)[order[group_starts]], [*codes, counts]
        )

    def addressed_parcels(self, texts: pa.Array, doc_ids: pa.Array) -> tuple:
        """Pack every trigram and its document ID into ``SHARD_PAYLOAD_SCHEMA`` columns."""
        tokens = split_tokens(texts)
        trigrams = _build_trigrams(
            self.dictionary.encode(tokens.distinct).take(tokens.index)
        )
        trigram_doc_ids = np.repeat(doc_ids.to_numpy(), np.diff(tokens.offsets))
        return pack_messages(
            self._shards(tokens), [*trigrams, trigram_doc_ids], rising=True
        )

    def uncommon_words(self, texts: pa.Array) -> tuple:
        """Return ``(shard, word)`` columns routing each out-of-dictionary word to both shards that need its count."""
        tokens = split_tokens(texts)
        positions = np.flatnonzero(
            is_long(self.dictionary.encode(tokens.distinct)).take(tokens.index)
        )
        shards = self._shards(tokens).take(
            np.concatenate([positions, positions + 1]), mode="wrap"
        )
        return shards, np.tile(tokens.distinct[tokens.index[positions]], 2)
