"""Iterative weighted averaging over neighbours in a large undirected graph.

Vertices are partitioned into groups, and one task per group holds its incoming links. Each step sends
a vertex's values as raw doubles once per group that contains a neighbour, rather than once per link.
Links are split into tiles by sender, so a task needs only its own sums and a few tiles in memory.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.caching import materialized
from millrace.operators.joins import lookup_join
from millrace.operators.ordering import with_global_row_number
from millrace.operators.partitioning import choose_task_count
from millrace.storage.scratch import checkpoint

TILE_LINKS = 250_000

# Each additional group can cost another copy of all values per step, so use a few large groups.
_MIN_GROUPS = 4
_MAX_GROUP_VERTICES = 1 << 20
_MAX_GROUP_LINKS = 1 << 24
_MAX_PACKED_LINKS = 2_000_000
_STEPS_PER_CHECKPOINT = 7
_TILE_SCHEMA = "tile int, links binary, values binary"
_LINK_DTYPE = np.dtype(
    [("sender", np.int32), ("receiver", np.int32), ("weight", np.float64)]
)


@dataclass(frozen=True)
class _TileGrid:
    """Partitioning scheme that assigns vertices to groups and links to tiles.

    Vertex ``row`` has local ID ``row // n_groups`` in group ``row % n_groups``. A tile holds the links
    from one strip (a contiguous range of local IDs) of a source group to a destination group. It
    receives only its senders' values, ordered by local ID.
    """

    names: Sequence[str]
    n_groups: int
    n_strips: int
    strip_size: int

    def tile(
        self, src_group: int | Column, strip: int | Column, dst_group: int | Column
    ) -> int | Column:
        """Return the tile ID. The ID modulo ``n_groups`` is the destination group."""
        return (src_group * self.n_strips + strip) * self.n_groups + dst_group

    def pack(self, links: pa.Table) -> pa.Table:
        """Serialize one tile's links and its senders' initial values."""
        links = links.sort_by([(name, "ascending") for name in _LINK_DTYPE.names])
        _, first_indices, senders = np.unique(
            links["sender"].to_numpy(), return_index=True, return_inverse=True
        )
        fields = [
            senders,
            links["receiver"].to_numpy() // self.n_groups,
            links["weight"].to_numpy(),
        ]
        packed = np.rec.fromarrays(fields, _LINK_DTYPE)
        values = np.stack(
            [links[name].to_numpy()[first_indices] for name in self.names]
        )
        return pa.table(
            {
                "tile": links["tile"][:1],
                "links": [packed.tobytes()],
                "values": [values.tobytes()],
            }
        )

    def _opened(self, batches: Iterator[pa.RecordBatch], group: int) -> Iterator[tuple]:
        for batch in batches:
            for tile, links, values in zip(
                batch["tile"].to_pylist(), batch["links"], batch["values"]
            ):
                if tile % self.n_groups != group:
                    raise RuntimeError(
                        f"tile {tile} was moved out of its group's partition"
                    )
                sender_values = np.frombuffer(values.as_buffer()).reshape(
                    len(self.names), -1
                )
                yield tile // (self.n_groups * self.n_strips), np.frombuffer(
                    links.as_buffer(), _LINK_DTYPE
                ), sender_values

    def _sums(
        self, batches: Iterator[pa.RecordBatch], group: int
    ) -> tuple[np.ndarray, np.ndarray, dict]:
        """Aggregate the incoming values for one group.

        Returns the weighted sums and weighted degrees, both indexed by local ID, and a mapping
        from each source group to the local IDs that have a neighbour in it.
        """
        group_size = self.n_strips * self.strip_size
        sums = np.zeros((len(self.names), group_size))
        degrees = np.zeros(group_size)
        linked_ids = {}
        for src_group, tiles in groupby(
            self._opened(batches, group), lambda tile: tile[0]
        ):
            is_linked = np.zeros(group_size, bool)
            for _, links, values in tiles:
                senders, receivers = (
                    links[endpoint].astype(np.intp)
                    for endpoint in ("sender", "receiver")
                )
                for total, value in zip(sums, values):
                    np.add.at(total, receivers, value[senders] * links["weight"])
                np.add.at(degrees, receivers, links["weight"])
                is_linked[receivers] = True
            linked_ids[src_group] = np.flatnonzero(is_linked).astype(np.int32)
        return sums, degrees, linked_ids

    def step(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute the neighbour means and emit them as messages for the next step.

        Links are symmetric, so a vertex's new values go to the groups it received values from.
        """
        group = TaskContext.get().partitionId()
        sums, degrees, linked_ids = self._sums(batches, group)
        for dst_group, local_ids in linked_ids.items():
            for strip in np.split(
                local_ids, np.flatnonzero(np.diff(local_ids // self.strip_size)) + 1
            ):
                tile = pa.array(
                    [self.tile(group, int(strip[0]) // self.strip_size, dst_group)],
                    pa.int32(),
                )
                yield pa.record_batch(
                    {
                        "tile": tile,
                        "values": [(sums[:, strip] / degrees[strip]).tobytes()],
                    }
                )

    def last_step(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = TaskContext.get().partitionId()
        sums, degrees, _ = self._sums(batches, group)
        local_ids = np.flatnonzero(degrees)
        means = (total[local_ids] / degrees[local_ids] for total in sums)
        yield pa.record_batch(
            {"row": local_ids * self.n_groups + group, **dict(zip(self.names, means))}
        )


def _build_tiles(
    links: DataFrame,
    vertices: DataFrame,
    initial_values: dict[str, Column],
    grid: _TileGrid,
    n_tasks: int,
) -> DataFrame:
    edges = links.filter("vertex_id < receiver").selectExpr(
        "vertex_id AS low", "receiver AS high", "weight"
    )
    edges = edges.groupBy("low", "high").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    for endpoint in ("low", "high"):
        edges = lookup_join(
            edges,
            vertices.selectExpr(f"vertex_id AS {endpoint}", f"row AS {endpoint}_row"),
            [endpoint],
        )
    symmetrize_sql = "stack(2, low, low_row, high_row, high, high_row, low_row) AS (vertex_id, sender, receiver)"
    strip = F.expr(f"sender div {grid.n_groups * grid.strip_size}")
    tile = grid.tile(
        F.col("sender") % grid.n_groups, strip, F.col("receiver") % grid.n_groups
    )
    partitioned = (
        edges.selectExpr(symmetrize_sql, "weight")
        .withColumn("tile", tile.cast("int"))
        .repartitionById(n_tasks, "tile")
    )
    initialized = partitioned.withColumns(initial_values).drop("vertex_id")
    return checkpoint(
        initialized.groupBy("tile").applyInArrow(
            lambda tile: grid.pack(tile), _TILE_SCHEMA
        )
    )


def neighbour_means(
    links: DataFrame,
    initial_values: dict[str, Column],
    steps: int,
    tile_links: int = TILE_LINKS,
) -> DataFrame:
    """Return each ``vertex_id`` and its values after ``steps`` iterations of weighted neighbour averaging.

    ``links`` must contain ``(vertex_id, receiver, weight)`` for both directions of every edge, with
    positive weights and no self-loops. ``initial_values`` maps each value column's name to a
    double expression computed from ``vertex_id``.
    """
    # Order by hash to spread high-degree vertices across all groups and strips.
    vertices = with_global_row_number(
        links.groupBy("vertex_id").count(),
        [F.xxhash64("vertex_id"), "vertex_id"],
        "row",
    )
    n_vertices, n_links = vertices.agg(F.count("*"), F.sum("count")).first()
    if not n_vertices:
        return vertices.select("vertex_id").withColumns(initial_values)
    n_groups = max(
        _MIN_GROUPS,
        math.ceil(n_vertices / _MAX_GROUP_VERTICES),
        math.ceil(n_links / _MAX_GROUP_LINKS),
    )
    n_strips = math.ceil(n_links / n_groups**2 / tile_links)
    grid = _TileGrid(
        tuple(initial_values),
        n_groups,
        n_strips,
        math.ceil(n_vertices / (n_groups * n_strips)),
    )
    n_tasks = choose_task_count(
        links.sparkSession, n_links, tile_links, _MAX_PACKED_LINKS
    )
    tiles = _build_tiles(links, vertices, initial_values, grid, n_tasks)

    sorted_tiles = (
        tiles.select("tile", "links")
        .repartitionById(n_groups, "tile")
        .sortWithinPartitions("tile")
    )

    def join_with_tiles(values: DataFrame) -> DataFrame:
        partitioned = values.repartitionById(n_groups, "tile")
        return sorted_tiles.join(
            partitioned.hint("merge"), "tile"
        ).sortWithinPartitions("tile")

    with materialized(sorted_tiles):
        messages = tiles.select("tile", "values")
        for step in range(1, steps):
            messages = join_with_tiles(messages).mapInArrow(
                grid.step, "tile int, values binary"
            )
            if step % _STEPS_PER_CHECKPOINT == 0:
                messages = checkpoint(messages)
        schema = ", ".join(["row long", *(f"{name} double" for name in initial_values)])
        means = join_with_tiles(messages).mapInArrow(grid.last_step, schema)
        return checkpoint(
            vertices.join(means, "row").select("vertex_id", *initial_values)
        )
