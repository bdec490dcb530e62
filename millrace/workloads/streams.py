"""Streaming workloads. Each trial runs a number of micro-batches and summarizes their durations."""

from abc import abstractmethod
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.generators.lists import sentences
from millrace.logs.timings import LATENCY_PERCENTILES, WARM_UP_BATCHES
from millrace.operators.joins import union_all
from millrace.session import create_small_dataframe
from millrace.stats.summaries import summarize_distribution
from millrace.storage.scratch import create_scratch_dir
from millrace.streaming import operators
from millrace.streaming.sinks import UpsertTable, run_batches
from millrace.streaming.sources import generate_pair_stream, read_text_stream
from millrace.workloads.base import Metrics, Workload, timed


@dataclass(frozen=True)
class PairStreamWorkload(Workload):
    """Runs key-value micro-batches back to back, or every ``batch_seconds`` if ``steady`` is set."""

    num_trials: int = 1
    num_streams: int = 1
    num_batches: int = 30
    warm_up_batches: int = WARM_UP_BATCHES
    batch_seconds: int = 2
    records_per_sec: int = 10_000
    unique_keys: int = 100_000
    unique_values: int = 1_000_000
    steady: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        if not 0 <= self.warm_up_batches < self.num_batches:
            raise ValueError(
                f"no batch is left after a warm-up of {self.warm_up_batches}"
            )

    @abstractmethod
    def aggregate(self, records: DataFrame) -> DataFrame:
        """Apply the stateful operator being benchmarked."""

    def generate(self, spark: SparkSession, seed: int) -> DataFrame:
        return union_all(
            generate_pair_stream(
                spark,
                batch_rows=self.records_per_sec
                * (1 if self.steady else self.batch_seconds),
                n_keys=self.unique_keys,
                n_values=self.unique_values,
                stream_no=stream_no,
                seed=seed,
                batch_seconds=self.batch_seconds,
                steady=self.steady,
            )
            for stream_no in range(1, self.num_streams + 1)
        )

    def keep(self, df: DataFrame, stack: ExitStack) -> DataFrame:
        return df

    def trial(self, df: DataFrame) -> Metrics:
        spark = df.sparkSession
        query = (
            self.aggregate(df)
            .writeStream.format("noop")
            .outputMode("update")
            .trigger(
                processingTime=f"{self.batch_seconds if self.steady else 0} seconds"
            )
            .option("checkpointLocation", create_scratch_dir(spark))
            .start()
        )
        durations = run_batches(query, self.num_batches)[self.warm_up_batches :]
        durations_df = create_small_dataframe(spark, zip(durations), "seconds double")
        return (
            summarize_distribution(durations_df, [], "seconds", LATENCY_PERCENTILES)
            .first()
            .asDict()
        )


class RunningSum(PairStreamWorkload):
    def aggregate(self, records: DataFrame) -> DataFrame:
        return operators.running_sum_by_key(records)


@dataclass(frozen=True)
class WindowGroup(PairStreamWorkload):
    window_seconds: int = 10

    @property
    def windows(self) -> operators.SlidingWindows:
        """Sliding windows with a zero watermark delay.

        Generated records are never late, so a window's state can be evicted as soon as it ends.
        """
        return operators.SlidingWindows(
            "arrived_at", self.window_seconds, self.batch_seconds, "0 seconds"
        )

    def aggregate(self, records: DataFrame) -> DataFrame:
        entries = F.sort_array(F.collect_list(F.struct("record_id", "rec_value")))
        return self.windows.aggregate_by_key(records, rec_values=entries["rec_value"])


class WindowConcat(WindowGroup):
    def aggregate(self, records: DataFrame) -> DataFrame:
        return operators.joined_values(super().aggregate(records))


@dataclass(frozen=True)
class FileRecovery(Workload):
    """Runs a streaming word count, restarting from the checkpoint for each new set of input files."""

    num_trials: int = 1
    num_deliveries: int = 3
    records_per_file: int = 10_000

    def generate(self, spark: SparkSession, seed: int) -> DataFrame:
        return sentences(
            spark, self.records_per_file, seed=seed, partitions=self.num_partitions
        )

    def trial(self, df: DataFrame) -> Metrics:
        spark = df.sparkSession
        input_dir = create_scratch_dir(spark)
        word_counts_df = operators.running_word_count(
            read_text_stream(spark, input_dir)
        )
        table = UpsertTable(word_counts_df, create_scratch_dir(spark), ["word"])
        elapsed_seconds = 0.0
        for _ in range(self.num_deliveries):
            df.select(F.array_join("words", " ")).write.mode("append").text(input_dir)
            elapsed_seconds += timed(table.catch_up)[1]
        words_sent = (
            df.agg(F.sum(F.size("words"))).first()[0] or 0
        ) * self.num_deliveries
        words_counted = table.read().agg(F.sum("occurrences")).first()[0] or 0
        return {
            "time": elapsed_seconds,
            "wordsSent": words_sent,
            "wordsCounted": words_counted,
        }
