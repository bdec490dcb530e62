"""Tokenization of text batches into arrays of 64-bit word hashes."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm.batches import get_string_buffers

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
# Small enough to fit in the CPU cache.
_WORD_BATCH_SIZE = 1 << 14
_SHORT_WORD_BYTES = 64


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``distinct[index]`` gives all word hashes, and ``offsets`` marks text boundaries."""

    distinct: np.ndarray
    index: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return self.distinct[self.index]

    def owners(self) -> np.ndarray:
        """Return the index of the source text for each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span. Short spans use a vectorized path that reads eight bytes at a time."""
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    hashes = (ends - starts).astype(np.uint64) * _HASH_MULTIPLIER
    for batch_start in range(0, len(starts), _WORD_BATCH_SIZE):
        spans = np.arange(batch_start, min(batch_start + _WORD_BATCH_SIZE, len(starts)))
        offsets = starts[spans]
        for _ in range(_SHORT_WORD_BYTES // 8):
            remaining_bytes = ends[spans] - offsets
            mixed = hashes[spans] + (
                uint64_view[offsets]
                & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[spans] = combine_hashes([combine_hashes([mixed])]).view(np.uint64)
            unfinished = np.flatnonzero(remaining_bytes > 8)
            spans = spans[unfinished]
            offsets = offsets[unfinished] + 8
        for span in spans:
            hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes.view(np.int64)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercasing only A-Z."""
    space, empty_string = (pa.scalar(text, texts.type) for text in (" ", ""))
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(pc.ascii_lower(texts), empty_string, space)
    )
    is_space = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    starts, ends = np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T
    encoded = pa.array(_hash_spans(data, starts, ends)).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary.to_numpy(),
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words, keeping only letters, combining marks and digits to ignore typography."""
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    data, bounds = get_string_buffers(
        pc.replace_substring_regex(encoded.dictionary, r"[^\p{L}\p{M}\p{N}]+", "")
    )
    index = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy()
    empty_indices = np.flatnonzero((np.diff(bounds) == 0)[index])
    distinct = _hash_spans(data, bounds[:-1], bounds[1:])
    return TokenizedTexts(
        distinct,
        np.delete(index, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash columns into one hash per row. The result depends on column order."""
    mixed = _HASH_MULTIPLIER
    for column in columns:
        mixed = (column.view(np.uint64) + mixed) * _HASH_MULTIPLIER
        mixed ^= mixed >> np.uint64(32)
    return mixed.view(np.int64)
