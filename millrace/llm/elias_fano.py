"""Bit-packed and Elias-Fano sequences that support vectorized queries without decompression.

Each is stored as one contiguous byte buffer, so it can be read directly from a memory-mapped file.
"""

import numpy as np

from millrace.llm.batches import lengths_to_offsets

_HEADER_BYTES = 16
# Lookup table of the set bit positions in each byte value, least significant first.
_SET_BITS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), axis=1, kind="stable"
).ravel()


def _with_header(first: int, second: int, *parts: np.ndarray) -> np.ndarray:
    return np.concatenate([np.array([first, second], "<i8").view(np.uint8), *parts])


class PackedInts:
    """Frame-of-reference encoded integers, bit-packed at the smallest width that fits (at most 57 bits)."""

    def __init__(self, data: np.ndarray):
        self._least, self._width = data[:_HEADER_BYTES].view("<i8").tolist()
        self._words = np.ndarray(
            len(data) - _HEADER_BYTES - 7, "<i8", data, _HEADER_BYTES, strides=1
        )

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        base = int(values.min(initial=0))
        width = (int(values.max(initial=0)) - base).bit_length()
        value_bytes = (values - base).astype("<i8").view(np.uint8).reshape(-1, 8)
        bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        return _with_header(
            base, width, np.packbits(bits, bitorder="little"), np.zeros(8, np.uint8)
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._words[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self._width) - 1
        ) + self._least


class _SelectIndex:
    """Finds the n-th set bit using the cumulative popcount before each byte."""

    def __init__(self, bits: np.ndarray):
        self._bits = bits
        self._before = lengths_to_offsets(np.bitwise_count(bits))

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        byte_index = np.searchsorted(self._before, ranks, "right") - 1
        return (
            8 * byte_index
            + _SET_BITS[
                8 * self._bits[byte_index].astype(np.intp)
                + ranks
                - self._before[byte_index]
            ]
        )


class EliasFano:
    """A non-decreasing sequence of n values below u, stored in about 2 + log2(u / n) bits each.

    The low bits of the values are bit-packed. The i-th value sets bit ``i + high bits`` of a bitmap.
    """

    def __init__(self, data: np.ndarray):
        self._low_bits, low_bytes = data[:_HEADER_BYTES].view("<i8").tolist()
        lows, highs = np.split(data[_HEADER_BYTES:], [low_bytes])
        self._lows = PackedInts(lows)
        self._ones = _SelectIndex(highs)
        self._zeros = _SelectIndex(~highs)
        self._n_zeros = int(np.bitwise_count(~highs).sum())

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        highs = np.zeros(len(values) + (max_value >> low_bits) + 2, bool)
        highs[(values >> low_bits) + np.arange(len(values))] = True
        lows = PackedInts.encode(values & (1 << low_bits) - 1)
        return _with_header(
            low_bits, len(lows), lows, np.packbits(highs, bitorder="little")
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._ones(indices) - indices << self._low_bits | self._lows[indices]

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        high = np.minimum(values >> self._low_bits, self._n_zeros - 1)
        low = values & (1 << self._low_bits) - 1
        end = self._zeros(high) - high
        lower_bound = np.where(
            high > 0, self._zeros(np.maximum(high - 1, 0)) - high + 1, 0
        )
        is_match = np.zeros(len(values), bool)
        query_indices = np.arange(len(values))
        start = lower_bound
        while len(active := np.flatnonzero(start < end)):
            query_indices = query_indices[active]
            start = start[active]
            end = end[active]
            middle = start + end >> 1
            difference = self._lows[middle] - low[query_indices]
            is_below = difference < 0
            start = start + is_below * (middle + 1 - start)
            end = middle + is_below * (end - middle)
            lower_bound[query_indices] = start
            is_match[query_indices] |= difference == 0
        return lower_bound, is_match
