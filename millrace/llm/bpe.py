"""Byte-level BPE in linear time, by backtracking from longest matches.

Two tokens are compatible if applying BPE to their concatenated bytes yields the same two tokens. The
BPE segmentation of a pre-token is the only one in which all adjacent tokens are compatible. The encoder
finds it by depth-first search, trying the longest token first and never retrying an exhausted position.
"""

from array import array
from collections.abc import Callable, Mapping
from functools import partial
from itertools import pairwise
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import (
    Kernel,
    annotate,
    get_string_buffers,
    list_array,
    lengths_to_offsets,
)
from millrace.llm.vocabulary import PRE_TOKEN_PATTERN, BoundedCache

_MAX_CACHE_ENTRIES = 680_000


def _compatible(ranks: Mapping[str, int], pair: tuple[str, str]) -> bool:
    """Check whether BPE reproduces ``pair`` from its concatenation, merging by lowest rank, then leftmost."""
    parts = list(pair[0] + pair[1])
    merge_ranks = [ranks.get(left + right, inf) for left, right in pairwise(parts)]
    while (min_rank := min(merge_ranks, default=inf)) < inf:
        i = merge_ranks.index(min_rank)
        parts[i] += parts.pop(i + 1)
        del merge_ranks[i]
        if i > 0:
            merge_ranks[i - 1] = ranks.get(parts[i - 1] + parts[i], inf)
        if i < len(merge_ranks):
            merge_ranks[i] = ranks.get(parts[i] + parts[i + 1], inf)
    return tuple(parts) == pair


class Encoder:
    """BPE encoder. Bytes are handled as Latin-1 characters, since the Aho-Corasick automaton searches strings."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._compatible = BoundedCache(
            partial(_compatible, self._ranks), _MAX_CACHE_ENTRIES
        )
        self._matcher = ahocorasick.Automaton()
        for token in self._ranks:
            self._matcher.add_word(token, token)
        self._matcher.make_automaton()
        self._shorter = {
            token: self._longest_proper_prefix(token) for token in self._ranks
        }

    def _longest_proper_prefix(self, token: str) -> str:
        prefix = token[:-1]
        while prefix and prefix not in self._ranks:
            prefix = prefix[:-1]
        return prefix

    def _cut(self, piece: str) -> list[str]:
        size = len(piece)
        # The next token to try at each position. It only ever gets shorter, which bounds the work.
        candidates = [""] * size
        for end_index, token in self._matcher.iter(piece):
            candidates[end_index + 1 - len(token)] = token
        compatible = self._compatible
        longest_prefix = self._shorter
        tokens, position = [], 0
        while position < size:
            token = candidates[position]
            if not token:
                position -= len(tokens.pop())
                continue
            candidates[position] = longest_prefix[token]
            if not tokens or compatible[tokens[-1], token]:
                tokens.append(token)
                position += len(token)
        return tokens

    def encode_pre_token(self, pre_token: str) -> bytes:
        """Return the token ids as packed 32-bit integers. A pre-token in the vocabulary is never split."""
        piece = pre_token.encode().decode("latin-1")
        tokens = [piece] if piece in self._ranks else self._cut(piece)
        return array("i", map(self._ranks.get, tokens)).tobytes()


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split before each space that follows visible ASCII, returning the chunks and each text's chunk offset.

    These positions are always pre-token boundaries, so each distinct chunk is pre-tokenized only once.
    """
    data, offsets = get_string_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks.dictionary_encode(), np.searchsorted(boundaries, offsets)


def _encode(texts: pa.Array, encoder: Callable[[str], bytes]) -> pa.Array:
    chunks, chunk_offsets = _split_into_chunks(texts)
    packed = [
        b"".join(map(encoder, PRE_TOKEN_PATTERN.findall(chunk)))
        for chunk in chunks.dictionary.to_numpy(False)
    ]
    data, offsets = get_string_buffers(
        pa.array(packed, pa.large_binary()).take(chunks.indices)
    )
    return list_array(data.view(np.int32), offsets[chunk_offsets] // 4)


def _token_table(ranks: Mapping[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())


def _decode(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    offsets = pa.array(
        lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy()),
        pa.int32(),
    )
    pieces = pa.ListArray.from_arrays(
        offsets, tokens.take(ids.flatten()), mask=ids.is_null()
    )
    return pc.binary_join(pieces, b"")


def encode_documents(
    docs: DataFrame, ranks: Mapping[bytes, int], decode: bool = False
) -> DataFrame:
    """Tokenize each ``text`` in full into a ``token_ids`` column. No string is treated as a special token.

    With ``decode``, the same task also adds the bytes ``decoded`` from those ids. Null or empty text
    has no tokens. Every row, including duplicates, is encoded independently and keeps its other
    columns; existing columns with the output names are replaced. No shuffle is required.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(dict(ranks))

    def create_kernel() -> Kernel:
        cached_encoder = BoundedCache(
            Encoder(vocabulary.value).encode_pre_token, _MAX_CACHE_ENTRIES
        ).__getitem__
        tokens = _token_table(vocabulary.value)

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids = _encode(texts, cached_encoder)
            return [ids, _decode(ids, tokens)] if decode else [ids]

        return encode

    return annotate(
        docs,
        create_kernel,
        "token_ids array<int>" + (", decoded binary" if decode else ""),
    )


def decode_documents(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    A null array or a null id yields null. An out-of-range id raises an error.
    """
    tokens = _token_table(ranks)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return _decode(ids, tokens)

    return encoded.withColumn("decoded", decode("token_ids"))
