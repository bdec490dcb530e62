"""Distributed multiplication of large matrices stored as dense blocks or sparse entries."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import is_finite_vector
from millrace.linalg.batches import as_lists, as_matrix
from millrace.operators.joins import many_to_many_join
from millrace.operators.partitioning import get_parallelism

_BLOCK_KEY = ("block_row", "block_col")
_TILE_SCHEMA = "block_row bigint, block_col bigint, cells array<double>"

# A skewed join key (the inner index) is split into slices whose product spans this many matrix rows and columns.
_SLICE_SPAN = 2048
_SLICE_ENTRIES = 1000


def filter_valid_blocks(blocks: DataFrame, tile: int) -> DataFrame:
    """Keep blocks that fit within the tile size and contain exactly ``n_rows * n_cols`` finite cells."""
    n_rows, n_cols = F.col("n_rows"), F.col("n_cols")
    fits_tile = n_rows.between(1, tile) & n_cols.between(1, tile)
    return blocks.filter(
        fits_tile & is_finite_vector(F.col("cells"), n_rows.cast("bigint") * n_cols)
    )


def _padded_sql(tile: int) -> str:
    row, column = f"n % {tile}", f"int(n div {tile})"
    cell = f"if({row} < n_rows AND {column} < n_cols, cells[{column} * n_rows + {row}], 0D)"
    return f"if(size(cells) = {tile**2}, cells, transform(sequence(0, {tile**2 - 1}), n -> {cell}))"


def _get_block_keys(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy() for name in _BLOCK_KEY])


def _sum_by_block_key(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Sum tiles by block key. Input must be sorted by key; only the last key's sum is buffered between batches."""

    def to_batch(keys: np.ndarray, tiles: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [keys[:, 0], keys[:, 1], as_lists(tiles)], [*_BLOCK_KEY, "cells"]
        )

    pending = None
    for keys, tiles in batches:
        group_starts = np.flatnonzero(
            np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
        )
        keys, sums = keys[group_starts], np.add.reduceat(tiles, group_starts)
        if pending and (pending[0] == keys[0]).all():
            sums[:1] += pending[1]
        elif pending:
            yield to_batch(*pending)
        yield to_batch(keys[:-1], sums[:-1])
        pending = keys[-1:], sums[-1:]
    if pending:
        yield to_batch(*pending)


def multiply_blocks(left: DataFrame, right: DataFrame, tile: int) -> DataFrame:
    """Multiply two block matrices and return full tiles as ``(block_row, block_col, cells)``.

    A block stores ``n_rows`` by ``n_cols`` cells in column-major order and occupies the top left of a
    square tile. Missing blocks are treated as zero. Products are summed map-side before the shuffle,
    so an output tile with many contributions receives at most one partial sum per task.
    """

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def multiply_tiles(batch: pa.RecordBatch) -> np.ndarray:
            # Reading column-major cells as row-major transposes each tile, so the operands are swapped.
            a, b = (as_matrix(batch[name]).reshape(-1, tile, tile) for name in "ab")
            return (b @ a).reshape(-1, tile**2)

        return _sum_by_block_key(
            (_get_block_keys(batch), multiply_tiles(batch)) for batch in batches
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _sum_by_block_key(
            (_get_block_keys(batch), as_matrix(batch["cells"])) for batch in batches
        )

    pairs = many_to_many_join(
        left.selectExpr("block_row", "block_col AS k", f"{_padded_sql(tile)} AS a"),
        right.selectExpr("block_row AS k", "block_col", f"{_padded_sql(tile)} AS b"),
        key="k",
        left_id="block_row",
        right_id="block_col",
        slice_rows=max(1, _SLICE_SPAN // tile),
    )
    return (
        pairs.sortWithinPartitions(*_BLOCK_KEY)
        .mapInArrow(multiply_partition, _TILE_SCHEMA)
        .repartition(get_parallelism(left.sparkSession), *_BLOCK_KEY)
        .sortWithinPartitions(*_BLOCK_KEY)
        .mapInArrow(merge_partial_sums, _TILE_SCHEMA)
    )


def tile_entries(tiles: DataFrame, tile: int) -> DataFrame:
    """Explode tiles into one row per cell, with row index ``i`` and column index ``j`` within the tile."""
    return tiles.select(
        *_BLOCK_KEY, F.posexplode("cells").alias("n", "entry")
    ).selectExpr(*_BLOCK_KEY, f"n % {tile} AS i", f"int(n div {tile}) AS j", "entry")


def multiply_entries(
    left: DataFrame, right: DataFrame, slice_entries: int = _SLICE_ENTRIES
) -> DataFrame:
    """Multiply two sparse matrices in coordinate format ``(i, j, entry)``, each with one row per coordinate."""
    pairs = many_to_many_join(
        left.selectExpr("i", "j AS k", "entry AS a"),
        right.selectExpr("i AS k", "j", "entry AS b"),
        key="k",
        left_id="i",
        right_id="j",
        slice_rows=slice_entries,
    )
    return pairs.groupBy("i", "j").agg(F.sum(F.col("a") * F.col("b")).alias("entry"))
