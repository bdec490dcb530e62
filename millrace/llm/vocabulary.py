"""Byte-level BPE vocabulary loading from rank files, and text pre-tokenization."""

import base64
import os
from collections.abc import Callable, Hashable
from pathlib import Path

import regex

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization pattern used to train the rank files. Tokens never cross a match boundary.
PRE_TOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Maximum number of characters after a match that can affect it. The pattern has no lookbehind.
PRE_TOKEN_LOOKAHEAD = 2


def load_ranks(rank_file: str | None = None) -> dict[bytes, int]:
    """Load the token-to-ID mapping from ``<base64> <rank>`` lines. The default file is in ``$TOKENIZER_DIR``."""
    path = (
        Path(rank_file)
        if rank_file
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    entries = (line.split() for line in path.read_bytes().splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: some bytes have no token"
        )
    return ranks


class BoundedCache(dict):
    """Cache that computes values on a miss and evicts all entries when full. Hits run no Python code."""

    def __init__(self, compute: Callable, capacity: int):
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self._capacity:
            self.clear()
        value = self[key] = self._compute(key)
        return value
