"""An n-gram trie of Elias-Fano sequences in one memory-mapped file (Pibiri and Venturini, 2017).

Each level has three sequences. ``pointers`` holds the offset of each parent node's first child.
``words`` holds the children's word ids, each offset by the last entry of the previous context so that
the whole level is increasing. ``values`` holds one small integer per node.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from millrace.llm.batches import get_string_buffers, lengths_to_offsets, run_starts
from millrace.llm.elias_fano import EliasFano, PackedInts
from millrace.storage.task_files import create_file, open_file

# Word codes in [0, SHORT_CODES) are used directly as ids. Each trie assigns its other codes ids from SHORT_CODES up.
SHORT_CODES = 1 << 20

# Small enough for a batch to fit in the CPU cache.
_QUERY_BATCH_SIZE = 1 << 14


def sorting_order(ids: np.ndarray) -> np.ndarray:
    """Return the indices that sort n-grams lexicographically, given one row of small non-negative ids per level."""
    bit_width = int(ids.max(initial=0)).bit_length()
    if bit_width * len(ids) > 63:
        return np.lexsort(ids[::-1])
    return np.argsort(
        sum(
            level_ids.astype(np.int64) << bit_width * i
            for i, level_ids in enumerate(ids[::-1])
        )
    )


def is_long(codes: np.ndarray) -> np.ndarray:
    return codes.view(np.uint64) >= SHORT_CODES


def word_ids(codes: np.ndarray, long_codes: np.ndarray) -> np.ndarray:
    """Map word codes to ids. Long codes missing from the sorted ``long_codes`` get an out-of-vocabulary id."""
    ids, long_mask = codes.copy(), is_long(codes)
    indices = np.searchsorted(long_codes, codes[long_mask])
    ids[long_mask] = SHORT_CODES + np.where(
        np.append(long_codes, 0)[indices] == codes[long_mask], indices, len(long_codes)
    )
    return ids


def write_trie(
    path: str, ids: np.ndarray, values: Sequence[np.ndarray], long_codes: np.ndarray
) -> int:
    """Write distinct, sorted n-grams to a trie file and return the trie's size in bytes.

    ``values[level]`` holds the value of each n-gram's node at that level.
    """
    buffers = {"long_codes": long_codes.view(np.uint8)}
    parents = np.zeros(1, np.int64)
    for level in range(len(ids)):
        nodes = run_starts(*ids[: level + 1])
        pointers = np.append(np.searchsorted(nodes, parents), len(nodes))
        offset_ids = np.append(0, ids[level, nodes] + 1)
        offset_ids[1:] += np.repeat(
            lengths_to_offsets(offset_ids[pointers[1:]])[:-1], np.diff(pointers)
        )
        buffers[f"pointers_{level}"] = EliasFano.encode(pointers)
        buffers[f"words_{level}"] = EliasFano.encode(offset_ids)
        buffers[f"values_{level}"] = PackedInts.encode(values[level][nodes])
        parents = nodes

    batch = pa.record_batch(
        {
            name: pa.array([data.tobytes()], pa.large_binary())
            for name, data in buffers.items()
        }
    )
    with create_file(path) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
        writer.write_batch(batch)
    return batch.nbytes


class Trie:
    """Reader for a trie file. The file is memory-mapped on a mounted filesystem and read into memory otherwise."""

    def __init__(self, path: str):
        with open_file(path) as file:
            batch = pa.ipc.open_file(file).get_batch(0)
        buffers = {
            name: get_string_buffers(batch[name])[0] for name in batch.schema.names
        }
        self._long_codes = buffers.pop("long_codes").view(np.int64)
        self._levels = [
            (
                EliasFano(buffers[f"pointers_{n}"]),
                EliasFano(buffers[f"words_{n}"]),
                PackedInts(buffers[f"values_{n}"]),
            )
            for n in range(len(buffers) // 3)
        ]

    def _descend(self, ids: np.ndarray) -> np.ndarray:
        """Compute ``path_sums`` for sorted n-grams of ids, looking up each distinct prefix once."""
        rows = np.arange(ids.shape[1])
        sums = np.zeros_like(rows)
        nodes = np.zeros_like(rows)
        for level_ids, (pointers, words, values) in zip(ids, self._levels):
            query_ids = level_ids[rows]
            prefix_starts = run_starts(nodes, query_ids)
            context_starts = run_starts(nodes[prefix_starts])
            parents = nodes[prefix_starts[context_starts]]
            n_queries = np.diff(context_starts, append=len(prefix_starts))
            base = np.repeat(words[pointers[parents]], n_queries)
            end = np.repeat(pointers[parents + 1], n_queries)
            successor, is_equal = words.successor(base + query_ids[prefix_starts] + 1)
            found = is_equal & (successor <= end)
            run_lengths = np.diff(prefix_starts, append=len(rows))
            rows = rows[np.repeat(found, run_lengths)]
            nodes = np.repeat(successor - 1, run_lengths * found)
            sums[rows] += values[nodes]
        return sums

    def path_sums(self, codes: np.ndarray) -> np.ndarray:
        """Sum the node values along each n-gram's longest prefix in the trie, given one row of word codes per level."""
        ids = word_ids(codes, self._long_codes)
        sums = np.empty(ids.shape[1], np.int64)
        for rows in np.array_split(
            sorting_order(ids), 1 + len(sums) // _QUERY_BATCH_SIZE
        ):
            sums[rows] = self._descend(ids.take(rows, axis=1))
        return sums
