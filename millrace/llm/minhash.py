"""Shingling, MinHash signatures and task-local similarity comparisons."""

from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from math import comb
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from millrace.llm.batches import (
    get_string_buffers,
    list_array,
    lengths_to_offsets,
    positions_in_runs,
    run_starts,
)
from millrace.llm.words import combine_hashes, split_words
from millrace.options import require_positive

Counts = TypeVar("Counts", int, np.ndarray, Column)

SIGNATURE_SCHEMA = (
    "doc_id long, text_hash long, n_bytes long, "
    "n_shingles long, set_hash binary, signature array<long>, sketch binary"
)
SHINGLE_SCHEMA = "pool long, doc_id long, n_shingles long, shingle long"

# A posting key stores the hash value in this many low bits and the coordinate index in the high bits.
_VALUE_BITS = 40
_LOW_BIT_OF_NIBBLES = np.uint64(0x1111111111111111)
_NIBBLES_PER_WORD = 16


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's distinct shingles, and the per-text offsets.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    words = split_words(texts)
    n_words = np.diff(words.offsets)
    n_shingles = np.where(n_words, np.maximum(n_words - width + 1, 1), 0)
    starts = np.repeat(words.offsets[:-1], n_shingles) + positions_in_runs(n_shingles)
    text_ends = np.repeat(words.offsets[1:], n_shingles)
    hashes = np.append(words.hashes(), [0] * width)
    shingles = combine_hashes(
        hashes[starts + i] * (starts + i < text_ends) for i in range(width)
    )
    offsets = lengths_to_offsets(n_shingles)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    unique_indices = run_starts(shingles, text_ends)
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def _read_sketches(table: pa.Table) -> np.ndarray:
    data, _ = get_string_buffers(table["sketch"].combine_chunks())
    return data.copy().view(np.uint64).reshape(table.num_rows, -1)


def _merge_groups(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the components of each row pair and label every row with its component's lowest row index."""
    while len(unmerged := np.flatnonzero(labels[left] != labels[right])):
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
    return labels


@dataclass(frozen=True)
class MinHash:
    """MinHash over shingles of ``shingle_words`` words, with a Jaccard similarity threshold of ``percent``.

    Two signatures match if at least ``min_collisions`` of their ``coordinates`` are equal. This is the
    highest cutoff with a false negative rate of at most ``miss_chance`` for pairs exactly at the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_chance: float = 1e-6
    seed: int = 0
    min_collisions: int = field(init=False)

    def __post_init__(self) -> None:
        require_positive(
            shingle_words=self.shingle_words,
            percent=self.percent,
            coordinates=self.coordinates,
        )
        if self.percent > 100 or self.coordinates % _NIBBLES_PER_WORD:
            raise ValueError(
                f"percent is at most 100, and coordinates a multiple of {_NIBBLES_PER_WORD}"
            )
        n = self.coordinates
        threshold = self.percent / 100
        binomial_cdf = accumulate(
            comb(n, k) * threshold**k * (1 - threshold) ** (n - k) for k in range(n)
        )
        object.__setattr__(
            self,
            "min_collisions",
            sum(prob <= self.miss_chance for prob in binomial_cdf),
        )
        if not self.min_collisions:
            raise ValueError(
                f"{n} coordinates are too few for {self.percent}% and this miss_chance"
            )

    def sign(self, texts: pa.Array, *passthrough_cols: pa.Array) -> list:
        """Compute signatures as ``SIGNATURE_SCHEMA`` columns. The sketch stores four bits per coordinate."""
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        nonempty = np.flatnonzero(np.diff(offsets))
        minima = np.zeros((len(texts), self.coordinates), np.uint64)
        for coordinate in range(self.coordinates if len(nonempty) else 0):
            multiplier = np.uint64(
                xxhash.xxh3_64_intdigest(coordinate.to_bytes(4), self.seed) | 1
            )
            minima[nonempty, coordinate] = np.minimum.reduceat(
                shingles.view(np.uint64) * multiplier, offsets[nonempty]
            )
        values = combine_hashes([minima]) & (1 << _VALUE_BITS) - 1
        keys = values | np.arange(self.coordinates) << _VALUE_BITS
        sketches = (values[:, ::2] << 4 | values[:, 1::2] & 15).astype(np.uint8)
        set_hashes = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        signatures = list_array(
            keys.ravel(), np.arange(len(texts) + 1) * self.coordinates
        )
        return [
            *passthrough_cols,
            np.diff(offsets),
            set_hashes,
            signatures,
            list(map(bytes, sketches)),
        ]

    def list_shingles(
        self, texts: pa.Array, pools: pa.Array, doc_ids: pa.Array
    ) -> list:
        """Return ``SHINGLE_SCHEMA`` columns with one row per distinct shingle in each text."""
        shingles, offsets = shingle_sets(texts, self.shingle_words)
        sizes = np.diff(offsets)
        return [
            *(
                np.repeat(column, sizes)
                for column in (pools.to_numpy(), doc_ids.to_numpy(), sizes)
            ),
            shingles,
        ]

    def is_similar(self, intersection_size: Counts, total_size: Counts) -> Counts:
        """Check whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return 100 * intersection_size >= self.percent * (
            total_size - intersection_size
        )

    def _collisions(
        self,
        sketches: np.ndarray,
        sizes: np.ndarray,
        left: np.ndarray,
        right: np.ndarray | int,
    ) -> np.ndarray:
        """Return an upper bound on equal coordinates per row pair, or 0 if the set sizes rule out a match."""
        diff_bits = sketches[left] ^ sketches[right]
        diff_bits |= diff_bits >> np.uint64(2)
        diff_bits |= diff_bits >> np.uint64(1)
        n_equal = self.coordinates - np.bitwise_count(
            diff_bits & _LOW_BIT_OF_NIBBLES
        ).sum(axis=1, dtype=np.int64)
        min_sizes = np.minimum(sizes[left], sizes[right])
        max_sizes = np.maximum(sizes[left], sizes[right])
        return n_equal * (100 * min_sizes >= self.percent * max_sizes)

    def merge_lists(self, postings: pa.Table) -> pa.Table:
        """Find connected components of matching signatures in each posting list, labelled by minimum ``doc_id``."""
        postings = postings.sort_by([("key", "ascending"), ("doc_id", "ascending")])
        keys, doc_ids, sizes = (
            postings[name].to_numpy() for name in ("key", "doc_id", "n_shingles")
        )
        sketches = _read_sketches(postings)
        list_ends = np.searchsorted(keys, keys, "right")
        labels = np.arange(len(doc_ids))
        rows = np.arange(len(doc_ids))
        offset = 1
        while len(rows := rows[rows + offset < list_ends[rows]]):
            unmerged = rows[labels[rows] != labels[rows + offset]]
            matches = unmerged[
                self._collisions(sketches, sizes, unmerged, unmerged + offset)
                >= self.min_collisions
            ]
            labels = _merge_groups(labels, matches, matches + offset)
            offset += 1
        has_match = np.bincount(labels)[labels] > 1
        members = pa.table(
            {"pool": doc_ids[labels[has_match]], "doc_id": doc_ids[has_match]}
        )
        return members.group_by(members.column_names, use_threads=False).aggregate([])

    def link(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs in a tile by exact Jaccard similarity and merge the components of matches.

        The best candidate is checked first and already merged components are skipped, so a cluster of
        near duplicates needs about one comparison per document. A pair's intersection is bounded by the
        number of shingles either shares with the rest of the tile, which prunes most pairs that only
        share a template.
        """
        shingles, offsets = shingle_sets(
            tile["text"].combine_chunks(), self.shingle_words
        )
        encoded = pa.array(shingles).dictionary_encode()
        sets = np.split(encoded.indices.to_numpy().astype(np.intp), offsets[1:-1])
        sketches = _read_sketches(tile)
        sizes = np.diff(offsets)
        in_row_set = np.zeros(len(encoded.dictionary), bool)
        is_shared = np.bincount(encoded.indices.to_numpy()) > 1
        n_shared = np.array([np.count_nonzero(is_shared[row_set]) for row_set in sets])
        initial_labels = tile["component"].to_numpy()
        labels = initial_labels.copy()
        for row, row_set in enumerate(sets):
            can_match = self.is_similar(
                np.minimum(n_shared[:row], n_shared[row]), sizes[:row] + sizes[row]
            )
            candidates = np.flatnonzero(can_match & (labels[:row] != labels[row]))
            collisions = self._collisions(sketches, sizes, candidates, row)
            is_match = collisions >= self.min_collisions
            candidates = candidates[is_match][np.argsort(-collisions[is_match])]
            in_row_set[row_set] = True
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if self.is_similar(
                    np.count_nonzero(in_row_set[sets[candidate]]),
                    len(row_set) + len(sets[candidate]),
                ):
                    min_label, max_label = sorted((labels[row], labels[candidate]))
                    labels[labels == max_label] = min_label
                    candidates = candidates[labels[candidates] != min_label]
            in_row_set[row_set] = False
        components, first_rows = np.unique(initial_labels, return_index=True)
        is_changed = labels[first_rows] != components
        return pa.table(
            {
                "node": components[is_changed],
                "component": labels[first_rows][is_changed],
            }
        )
