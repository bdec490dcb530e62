"""A model with one parameter row per word or product, trained on blocks of examples.

Examples stay in their blocks. In each pass, a block fetches the model rows it uses and pre-aggregates
its contribution to each, so a row used by every example costs only one entry per block. A small model
is broadcast, and one total per row is collected. A larger model is sharded and joined with the
blocks, so no single process holds all of it. Both strategies produce the same results.
"""

import math
import pickle
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby, starmap
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.linalg.batches import add_pairwise, as_lists, reduce_batches
from millrace.operators.partitioning import get_parallelism, choose_task_count
from millrace.storage.scratch import checkpoint

# Maximum number of values in a shard or a broadcast model (32 MB).
SHARD_VALUES = 1 << 22

# If the partial sums of all tasks exceed this many values (4 MB), they are reduced before being collected.
_COLLECTED_VALUES = 1 << 19
# With at most this many block partitions, each emits its own partial sum.
_SMALL_PARTITION_COUNT = 32
# With more, partitions that would queue for the same core are coalesced, up to this many per partial sum.
_MAX_TASK_PARTITIONS = 8
_MESSAGE_SCHEMA = "key long, parcel binary"

# Named arrays. 'rows' holds the distinct indices of the model rows that the block uses.
Block = dict[str, np.ndarray]
# (block, its model rows) -> (per-row contributions, global contribution that applies to every row).
Contribute = Callable[[Block, np.ndarray], tuple[np.ndarray, np.ndarray | float]]
# (model rows, per-row sums, global sum) -> new row values. Both sums cover all blocks.
Update = Callable[[np.ndarray, np.ndarray, np.ndarray | float], np.ndarray]
Emit = Callable[[Block, np.ndarray], Iterable[pa.RecordBatch]]


def _serialize_message(key: int, content: object) -> pa.RecordBatch:
    return pa.record_batch(
        {"key": [key], "parcel": [pickle.dumps(content, pickle.HIGHEST_PROTOCOL)]}
    )


def _opened(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for key, payload in zip(batch["key"].to_pylist(), batch["parcel"]):
            yield key, pickle.loads(payload.as_buffer())


def _flat_map(
    messages: DataFrame, emit: Callable, schema: str = _MESSAGE_SCHEMA
) -> DataFrame:
    return messages.mapInArrow(
        lambda batches: (out for entry in _opened(batches) for out in emit(*entry)),
        schema,
    )


def _cogroup_messages(
    state: DataFrame, messages: DataFrame, emit: Callable, schema: str = _MESSAGE_SCHEMA
) -> DataFrame:
    """Call ``emit`` with each key, its single payload in ``state`` and an iterator of its payloads in ``messages``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, entries in groupby(_opened(batches), itemgetter(0)):
            payloads = map(itemgetter(1), entries)
            yield from emit(key, next(payloads), payloads)

    combined = state.withColumn("is_mail", F.lit(False)).union(
        messages.withColumn("is_mail", F.lit(True))
    )
    sorted_df = combined.repartition(
        get_parallelism(state.sparkSession), "key"
    ).sortWithinPartitions("key", "is_mail")
    return sorted_df.mapInArrow(process_partition, schema)


def pack_blocks(
    examples: DataFrame,
    block_id: Column,
    n_tasks: int,
    pack: Callable[[pa.Table], Block],
) -> DataFrame:
    """Pack examples into one checkpointed row per block. ``key`` holds the block ID, so a pass can filter on it."""

    def serialize_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_serialize_message(key[1].as_py(), pack(table))])

    keyed = examples.withColumn("key", block_id.cast("long")).withColumn(
        "task", F.expr(f"int(key % {n_tasks})")
    )
    grouped = keyed.repartitionById(n_tasks, "task").groupBy("task", "key")
    return checkpoint(grouped.applyInArrow(serialize_block, _MESSAGE_SCHEMA))


class ModelTable(ABC):
    @abstractmethod
    def map_blocks(self, blocks: DataFrame, emit: Emit, schema: str) -> DataFrame:
        """Apply ``emit`` to each block and its model rows, and return the output as a DataFrame."""

    @abstractmethod
    def updated(
        self, blocks: DataFrame, contribute: Contribute, update: Update
    ) -> "ModelTable":
        """Return the model after one pass over ``blocks``, which must not be empty."""

    @abstractmethod
    def total(self, summarize: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Compute a small summary of all model rows. ``summarize`` must be additive over any split of the rows."""

    @abstractmethod
    def to_frame(self) -> DataFrame:
        """Return the model as a DataFrame with columns ``(row, values)``."""


class _BroadcastModelTable(ModelTable):
    def __init__(self, spark: SparkSession, values: np.ndarray, row_width: int):
        self._spark = spark
        self._values = values
        self._row_values = row_width

    def map_blocks(self, blocks: DataFrame, emit: Emit, schema: str) -> DataFrame:
        model_bc = self._spark.sparkContext.broadcast(self._values)
        return _flat_map(
            blocks, lambda _, block: emit(block, model_bc.value[block["rows"]]), schema
        )

    def updated(
        self, blocks: DataFrame, contribute: Contribute, update: Update
    ) -> ModelTable:
        model_bc = self._spark.sparkContext.broadcast(self._values)
        n_rows = len(self._values)
        n_tasks, dtype = blocks.rdd.getNumPartitions(), self._values.dtype
        if n_tasks > _SMALL_PARTITION_COUNT:
            # Accumulate in float64, since float32 rounding would depend on the number of cores.
            n_tasks, dtype = (
                choose_task_count(self._spark, n_tasks, 1, _MAX_TASK_PARTITIONS),
                np.float64,
            )
            blocks = blocks.coalesce(n_tasks)
        n_ranges = min(
            n_rows,
            n_tasks,
            math.ceil(n_tasks * n_rows * self._row_values / _COLLECTED_VALUES),
        )

        def emit_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            values = model_bc.value
            partition_blocks = map(itemgetter(1), _opened(batches))
            contributions = (
                (block["rows"], *contribute(block, values[block["rows"]]))
                for block in partition_blocks
            )
            row_sums, global_sum = _sums(n_rows, contributions, dtype)
            if row_sums is not None:
                yield from (
                    _serialize_message(key, (chunk, global_sum))
                    for key, chunk in enumerate(np.array_split(row_sums, n_ranges))
                )

        range_sums, global_sums = zip(
            *_collect_totals(
                blocks.mapInArrow(emit_partial_sums, _MESSAGE_SCHEMA),
                n_ranges,
                self._values.dtype,
            )
        )
        model_bc.unpersist()
        return _BroadcastModelTable(
            self._spark,
            update(self._values, np.concatenate(range_sums), global_sums[0]),
            self._row_values,
        )

    def total(self, summarize: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return summarize(self._values)

    def to_frame(self) -> DataFrame:
        columns = {
            "row": np.arange(len(self._values)),
            "values": as_lists(self._values.astype(float)),
        }
        return self._spark.createDataFrame(pa.table(columns))


def _sums(n_rows: int, contributions: Iterable[tuple], dtype: DTypeLike) -> tuple:
    row_sums, global_sum = None, 0
    for row_ids, row_contribs, global_contrib in contributions:
        row_sums = (
            np.zeros((n_rows, row_contribs.shape[1]), dtype)
            if row_sums is None
            else row_sums
        )
        row_sums[row_ids] += row_contribs
        global_sum = global_sum + global_contrib
    return row_sums, global_sum


def _sum_by_key(
    batches: Iterable[pa.RecordBatch], dtype: DTypeLike
) -> Iterator[tuple[int, tuple]]:
    for key, entries in groupby(_opened(batches), itemgetter(0)):
        row_sums, global_sum = reduce(add_pairwise, map(itemgetter(1), entries))
        yield key, (row_sums.astype(dtype, copy=False), global_sum)


def _collect_totals(sums: DataFrame, n_keys: int, dtype: DTypeLike) -> list[tuple]:
    """Collect the total for each key. Partial sums are added in task order, so rounding is deterministic."""
    if n_keys > 1:
        partitioned = sums.withColumn("task", F.spark_partition_id()).repartitionById(
            n_keys, F.col("key").cast("int")
        )
        sorted_df = partitioned.sortWithinPartitions("key", "task")
        sums = sorted_df.mapInArrow(
            lambda batches: starmap(_serialize_message, _sum_by_key(batches, dtype)),
            _MESSAGE_SCHEMA,
        )
    return [total for _, total in _sum_by_key(sums.toArrow().to_batches(), dtype)]


def _split_by_shard(
    row_ids: np.ndarray, n_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each shard ID with the positions in ``row_ids`` of the rows in that shard."""
    order = np.argsort(row_ids % n_shards, kind="stable")
    return enumerate(
        np.split(
            order, np.searchsorted(row_ids[order] % n_shards, np.arange(1, n_shards))
        )
    )


class _ShardedModelTable(ModelTable):
    """A model sharded round-robin. Shard s holds rows s, s + n, s + 2n, ..., spreading hot rows over all n shards."""

    def __init__(self, shards: DataFrame, n_shards: int):
        self._shards = checkpoint(shards)
        self._n_shards = n_shards

    def map_blocks(self, blocks: DataFrame, emit: Emit, schema: str) -> DataFrame:
        n_shards = self._n_shards

        def request_rows(key: int, block: Block) -> Iterator[pa.RecordBatch]:
            for shard_id, positions in _split_by_shard(block["rows"], n_shards):
                if len(positions):
                    yield _serialize_message(
                        shard_id, (key, positions, block["rows"][positions] // n_shards)
                    )

        def fetch_rows(
            _: int, values: np.ndarray, requests: Iterator[tuple]
        ) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_message(key, (positions, values[local_ids]))
                for key, positions, local_ids in requests
            )

        def process_block(
            _: int, block: Block, responses: Iterator[tuple]
        ) -> Iterable[pa.RecordBatch]:
            positions, values = map(np.concatenate, zip(*responses))
            return emit(block, values[np.argsort(positions)])

        return _cogroup_messages(
            blocks,
            _cogroup_messages(
                self._shards, _flat_map(blocks, request_rows), fetch_rows
            ),
            process_block,
            schema,
        )

    def updated(
        self, blocks: DataFrame, contribute: Contribute, update: Update
    ) -> ModelTable:
        n_shards = self._n_shards

        def emit_contributions(
            block: Block, values: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            row_contribs, global_contrib = contribute(block, values)
            for shard_id, positions in _split_by_shard(block["rows"], n_shards):
                yield _serialize_message(
                    shard_id,
                    (
                        block["rows"][positions] // n_shards,
                        row_contribs[positions],
                        global_contrib,
                    ),
                )

        def update_shard(
            shard_id: int, values: np.ndarray, contributions: Iterator[tuple]
        ) -> list[pa.RecordBatch]:
            return [
                _serialize_message(
                    shard_id,
                    update(values, *_sums(len(values), contributions, values.dtype)),
                )
            ]

        return _ShardedModelTable(
            _cogroup_messages(
                self._shards,
                self.map_blocks(blocks, emit_contributions, _MESSAGE_SCHEMA),
                update_shard,
            ),
            n_shards,
        )

    def total(self, summarize: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return reduce_batches(
            self._shards,
            lambda batch: sum(summarize(shard) for _, shard in _opened([batch])),
            np.add,
        )

    def to_frame(self) -> DataFrame:
        n_shards = self._n_shards

        def unpack_shard(shard_id: int, values: np.ndarray) -> list[pa.RecordBatch]:
            row_ids = shard_id + n_shards * np.arange(len(values))
            return [
                pa.record_batch(
                    {"row": row_ids, "values": as_lists(values.astype(float))}
                )
            ]

        return _flat_map(self._shards, unpack_shard, "row long, values array<double>")


def init_model(
    spark: SparkSession,
    n_rows: int,
    row_width: int,
    initializer: Callable[[np.ndarray], np.ndarray],
    shard_values: int = SHARD_VALUES,
) -> ModelTable:
    """Create a broadcast or sharded model, depending on its size, with values from ``initializer(row_ids)``.

    ``row_width`` is the number of values in a model row, or in a block's contribution to one.
    """
    if n_rows * row_width <= shard_values:
        return _BroadcastModelTable(spark, initializer(np.arange(n_rows)), row_width)
    n_shards = min(
        n_rows,
        max(math.ceil(n_rows * row_width / shard_values), get_parallelism(spark)),
    )

    def init_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_id in batch["id"].to_pylist():
                yield _serialize_message(
                    shard_id, initializer(np.arange(shard_id, n_rows, n_shards))
                )

    return _ShardedModelTable(
        spark.range(n_shards).mapInArrow(init_shards, _MESSAGE_SCHEMA), n_shards
    )
