"""Incremental token counting that avoids re-encoding whole documents after an edit.

Each document has a segment tree. A leaf covers consecutive whole pre-tokens, and every node stores
the character and token counts of its subtree. An edit locates its leaves by character offset,
re-encodes until the new pre-tokens align with an existing leaf boundary, and updates the ancestors.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import Kernel, annotate
from millrace.llm.vocabulary import PRE_TOKEN_PATTERN, PRE_TOKEN_LOOKAHEAD, BoundedCache
from millrace.options import require_positive

EDITS_SCHEMA = "array<struct<start: int, end: int, replacement: string>>"
TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"

_RESULT_SCHEMA = f"text string, tree {TREE_SCHEMA}, n_tokens_before long, n_tokens long, reencoded_chars long"
_MAX_CACHE_ENTRIES = 340_000

Leaf = tuple[int, int]


@dataclass
class SegmentTree:
    """Character and token sums in heap layout: node 1 is the root and leaves fill each list's second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, leaves: Sequence[Leaf]) -> Self:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls([0] * 2 * width, [0] * 2 * width)
        tree.assign(width, leaves)
        return tree

    def assign(self, first: int, leaves: Sequence[Leaf]) -> None:
        """Overwrite the leaves starting at node ``first`` and recompute their ancestors' sums."""
        for node, leaf in enumerate(leaves, first):
            self.chars[node], self.tokens[node] = leaf
        last = first + len(leaves) - 1
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def spliced(self, first: int, last: int, leaves: Sequence[Leaf]) -> Self:
        """Return a new tree with nodes ``first`` through ``last`` replaced by any number of leaves."""
        nodes = list(zip(self.chars, self.tokens))
        merged_leaves = [*nodes[len(nodes) // 2 : first], *leaves, *nodes[last + 1 :]]
        return self.of([leaf for leaf in merged_leaves if leaf[0]])

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf node containing ``position`` (clamped to the text) and the leaf's start offset."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start


@dataclass(frozen=True)
class IncrementalTokenCounter:
    count_tokens: Callable[[str], int]
    leaf_size: int

    def _leaves(self, pre_tokens: list[str], chunk_size: int) -> list[Leaf]:
        chunks = (
            pre_tokens[i : i + chunk_size]
            for i in range(0, len(pre_tokens), chunk_size)
        )
        return [
            (len("".join(chunk)), sum(map(self.count_tokens, chunk)))
            for chunk in chunks
        ]

    def build(self, text: str) -> SegmentTree:
        return SegmentTree.of(
            self._leaves(PRE_TOKEN_PATTERN.findall(text), self.leaf_size)
        )

    def edit(
        self, text: str, tree: SegmentTree, start: int, end: int, replacement: str
    ) -> tuple[str, SegmentTree, int]:
        """Apply one edit and return the new text, its tree, and the number of re-encoded characters."""
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        text = text[:start] + replacement + text[end:]
        first, region_start = tree.leaf_at(start - PRE_TOKEN_LOOKAHEAD)
        last, last_start = tree.leaf_at(end)
        region_end = last_start + tree.chars[last] + len(replacement) - (end - start)

        pre_tokens = []
        for match in PRE_TOKEN_PATTERN.finditer(text, region_start):
            pre_tokens.append(match[0])
            while match.end() > region_end:
                last += 1
                region_end += tree.chars[last]
            if match.end() == region_end:
                break

        n_leaves = last - first + 1
        chunk_size = max(1, -(-len(pre_tokens) // n_leaves))
        if chunk_size > 2 * self.leaf_size:
            tree = tree.spliced(first, last, self._leaves(pre_tokens, self.leaf_size))
        else:
            leaves = self._leaves(pre_tokens, chunk_size)
            tree.assign(first, leaves + [(0, 0)] * (n_leaves - len(leaves)))
        return text, tree, region_end - region_start

    def update(
        self, text: str, saved_tree: dict | None, edits: list[dict | None] | None
    ) -> tuple:
        can_reuse_tree = (
            saved_tree and saved_tree["chars"] and saved_tree["chars"][1] == len(text)
        )
        tree = SegmentTree(**saved_tree) if can_reuse_tree else self.build(text)
        n_tokens_before = tree.tokens[1]
        reencoded_chars = 0
        for edit in edits or ():
            if edit and edit["start"] is not None and edit["end"] is not None:
                text, tree, n_chars = self.edit(
                    text, tree, edit["start"], edit["end"], edit["replacement"] or ""
                )
                reencoded_chars += n_chars
        return text, vars(tree), n_tokens_before, tree.tokens[1], reencoded_chars


def count_tokens(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    edits: Column | None = None,
    tree: Column | None = None,
    leaf_size: int = 16,
) -> DataFrame:
    """Apply each row's ``edits`` to its ``text``, and count its tokens before and after.

    Edits ``(start, end, replacement)`` are applied in order. Offsets are zero-based, end-exclusive
    code point positions in the text produced by the preceding edits. The result has the edited
    ``text``, its ``tree``, ``n_tokens_before``, ``n_tokens`` and ``reencoded_chars``. Store it and
    pass its ``tree`` with the next edits to re-encode only the edited regions. Each leaf holds
    about ``leaf_size`` pre-tokens.

    A null text or replacement is treated as empty, an edit with a null offset is skipped, and
    offsets are clamped to the text. A tree is rebuilt if it is null or does not match the text's
    length. Rows, including duplicates, are processed independently without a shuffle. Input columns
    are preserved unless an output column of the same name overwrites them.
    """
    require_positive(leaf_size=leaf_size)
    ranks_bc = docs.sparkSession.sparkContext.broadcast(dict(ranks))

    def create_kernel() -> Kernel:
        piece_encoder = tiktoken.Encoding(
            "piece", pat_str="(?s).+", mergeable_ranks=ranks_bc.value, special_tokens={}
        )
        count_cache = BoundedCache(
            lambda pre_token: len(piece_encoder.encode_ordinary(pre_token)),
            _MAX_CACHE_ENTRIES,
        )
        counter = IncrementalTokenCounter(count_cache.__getitem__, leaf_size)

        def process_batch(*columns: pa.Array) -> list[tuple]:
            return list(
                zip(*map(counter.update, *(column.to_pylist() for column in columns)))
            )

        return process_batch

    inputs = F.lit(tree).cast(TREE_SCHEMA).alias("tree"), F.lit(edits).cast(
        EDITS_SCHEMA
    ).alias("edits")
    return annotate(docs, create_kernel, _RESULT_SCHEMA, *inputs)
