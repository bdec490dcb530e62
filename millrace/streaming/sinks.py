"""Streaming Parquet sinks with exactly-once semantics.

Each micro-batch writes its changes to its own ``batch_id`` partition, so replaying a batch after
a restart is idempotent. Partitions are merged on read. The merged state is periodically saved as
a snapshot, which limits the number of partitions a reader has to merge. Superseded partitions are
never read again, and their cleanup is left to the storage retention policy.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from millrace.operators.partitioning import shuffle_width
from millrace.session import create_small_dataframe
from millrace.storage import filesystem

SNAPSHOT_INTERVAL = 50


class StreamTable(ABC):
    """Base class for sinks that store a stream's result table and checkpoint under one directory."""

    output_mode: str

    def __init__(
        self,
        stream_df: DataFrame,
        base_dir: str,
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        self._spark = stream_df.sparkSession
        self._stream = stream_df
        self._rows = f"{base_dir}/rows"
        self._checkpoint = f"{base_dir}/checkpoint"
        self._snapshot_every = snapshot_every

    @abstractmethod
    def _changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to store for one micro-batch."""

    @abstractmethod
    def _merge(self, changes_df: DataFrame) -> DataFrame:
        """Merge the changes from multiple batches, tagged with ``batch_id``, into the result table."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint. By default it runs until stopped."""
        writer = self._stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self.write
        )
        writer = writer.trigger(**trigger) if trigger else writer
        # A stream keeps one state store per shuffle partition, and AQE cannot coalesce them.
        with shuffle_width(self._spark):
            return writer.option("checkpointLocation", self._checkpoint).start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        output_df = self._changes(batch_df)
        if batch_id and batch_id % self._snapshot_every == 0:
            previous_df = self._stored(range(batch_id - self._snapshot_every, batch_id))
            output_df = self._merge(
                output_df.withColumn("batch_id", F.lit(batch_id)).unionByName(
                    previous_df
                )
            )
        output_df.write.mode("overwrite").parquet(self._batch_folder(batch_id))

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch. Safe to call while the stream is running."""
        last_batch_id = self._last_complete_batch()
        if last_batch_id is None:
            return create_small_dataframe(
                self._spark, [], self._changes(self._stream).schema.toDDL()
            )
        batch_ids = range(
            last_batch_id - last_batch_id % self._snapshot_every, last_batch_id + 1
        )
        stored_df = self._stored(batch_ids)
        return (
            self._merge(stored_df) if len(batch_ids) > 1 else stored_df.drop("batch_id")
        )

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self._rows}/batch_id={batch_id}"

    def _last_complete_batch(self) -> int | None:
        partition_dirs = filesystem.list_names(self._spark, self._rows)
        for batch_id in sorted(
            (int(name.partition("=")[2]) for name in partition_dirs), reverse=True
        ):
            if filesystem.exists(
                self._spark, f"{self._batch_folder(batch_id)}/_SUCCESS"
            ):
                return batch_id
        return None

    def _stored(self, batch_ids: range) -> DataFrame:
        fields = [
            *self._changes(self._stream).schema,
            StructField("batch_id", LongType()),
        ]
        reader = self._spark.read.schema(StructType(fields)).option(
            "basePath", self._rows
        )
        return reader.parquet(*map(self._batch_folder, batch_ids))


class UpsertTable(StreamTable):
    """Sink that upserts a streaming aggregation's results by key. Late records update existing rows."""

    output_mode = "update"

    def __init__(
        self,
        stream_df: DataFrame,
        base_dir: str,
        keys: Sequence[str],
        snapshot_every: int = SNAPSHOT_INTERVAL,
    ):
        super().__init__(stream_df, base_dir, snapshot_every)
        self._keys = list(keys)

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        return batch_df

    def _merge(self, changes_df: DataFrame) -> DataFrame:
        columns = self._stream.columns
        latest_values = [
            F.max_by(name, "batch_id").alias(name)
            for name in columns
            if name not in self._keys
        ]
        return changes_df.groupBy(*self._keys).agg(*latest_values).select(*columns)


class IncrementalCountTable(StreamTable):
    """Sink that counts occurrences of each distinct row as ``n_rows``, without any streaming state.

    Select the grouping columns beforehand: a key, a time bucket, ``spark_partition_id()``, or no
    columns for a global count.
    """

    output_mode = "append"

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("n_rows"))

    def _merge(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.groupBy(*self._stream.columns).agg(
            F.sum("n_rows").alias("n_rows")
        )


def run_batches(query: StreamingQuery, n_batches: int) -> list[float]:
    """Stop an unbounded query after its first ``n_batches`` and return their durations in seconds."""
    durations: dict[int, float] = {}
    last_batch_id = -1
    try:
        while last_batch_id < n_batches - 1 and not query.awaitTermination(0.05):
            last_progress = query.lastProgress
            if last_progress is None or last_progress.batchId == last_batch_id:
                continue
            # Fetch the full progress history only if a batch was missed between polls.
            for progress in (
                [last_progress]
                if last_progress.batchId == last_batch_id + 1
                else query.recentProgress
            ):
                if "addBatch" in progress.durationMs:
                    last_batch_id = progress.batchId
                    durations[last_batch_id] = progress.batchDuration / 1000
    finally:
        query.stop()
    return [
        duration
        for batch_id, duration in sorted(durations.items())
        if batch_id < n_batches
    ]
