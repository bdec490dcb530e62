"""Generators for random block matrices and ring similarity graphs."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millrace.functions.draws import Draws
from millrace.generators.rows import row_ids
from millrace.linalg.batches import as_lists
from millrace.options import require_positive

_BLOCK_SCHEMA = (
    "block_row bigint, block_col bigint, n_rows int, n_cols int, cells array<double>, "
    "mean_value double, mean_square double"
)


def block_matrix(
    spark: SparkSession,
    n_rows: int,
    n_cols: int,
    block_size: int = 1024,
    seed: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """Generate a standard normal matrix as dense, column-major blocks. Edge blocks may be smaller.

    A block can hold about a million values, so it is generated in NumPy, seeded by its coordinates.
    Each block includes its mean and mean square so it can be validated without reading the cells.
    """
    require_positive(n_cols=n_cols, block_size=block_size)
    sampler = Draws(seed).child("matrix")
    n_col_blocks = math.ceil(n_cols / block_size)

    def generate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for position, block in enumerate(batch.to_pylist()):
                rng = sampler.once("cells", block["block_row"], block["block_col"])
                cells = rng.standard_normal((1, block["n_rows"] * block["n_cols"]))
                yield (
                    batch.slice(position, 1)
                    .append_column("cells", as_lists(cells))
                    .append_column("mean_value", [cells.mean()])
                    .append_column("mean_square", [np.vdot(cells, cells) / cells.size])
                )

    return (
        row_ids(
            spark,
            math.ceil(n_rows / block_size) * n_col_blocks,
            block_size**2,
            partitions,
        )
        .selectExpr(
            f"row_id div {n_col_blocks} AS block_row",
            f"row_id % {n_col_blocks} AS block_col",
        )
        .selectExpr(
            "*",
            f"int(least({block_size}, {n_rows} - block_row * {block_size})) AS n_rows",
            f"int(least({block_size}, {n_cols} - block_col * {block_size})) AS n_cols",
        )
        .mapInArrow(generate_blocks, _BLOCK_SCHEMA)
    )


def ring_graph(
    spark: SparkSession,
    n_vertices: int,
    degree: int = 20,
    partitions: int | None = None,
) -> DataFrame:
    """Generate a ring lattice with unit-weight edges from each vertex to its ``degree // 2`` predecessors."""
    if degree < 2:
        raise ValueError(f"a ring has a degree of at least 2, not {degree}")
    return (
        row_ids(spark, n_vertices, degree, partitions)
        .selectExpr("row_id AS src", f"explode(sequence(1, {degree // 2})) AS hop")
        .selectExpr(
            "src", "hop", f"pmod(src - hop, {n_vertices}) AS dst", "1D AS weight"
        )
    )
