"""Streaming jobs. Each processes all available input and returns its result table.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint and reads only new
files. Windows are ``length`` seconds long and start every ``slide`` seconds.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.joins import size_aware_lookup_join, union_all
from millrace.sources.tables import read_table
from millrace.storage.warehouse import Warehouse
from millrace.streaming import operators
from millrace.streaming.operators import SlidingWindows
from millrace.streaming.sinks import IncrementalCountTable, UpsertTable, run_batches
from millrace.streaming.sources import (
    generate_pair_stream,
    read_table_stream,
    read_text_stream,
)

_WINDOW_KEYS = ("window_start", "window_end", "rec_key")


def _read_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, "kv_records")


def stream_running_sum(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    more_data_dirs: Sequence[str] = (),
) -> DataFrame:
    """Union the input streams and maintain a running sum per key, with no state expiry.

    Streams in the same table are read together regardless of ``stream_no``, so each file is
    read once. Use ``more_data_dirs`` to add streams from other directories.
    """
    records = union_all(
        _read_record_stream(spark, input_dir)
        for input_dir in (data_dir, *more_data_dirs)
    )
    sink_path = Warehouse(spark, output_dir).path("running_sum")
    return UpsertTable(
        operators.running_sum_by_key(records), sink_path, ["rec_key"]
    ).catch_up()


def _aggregate_window_values(
    spark: SparkSession, data_dir: str, sink_path: str, windows: SlidingWindows
) -> DataFrame:
    """Upsert per-pane values from the stream, then merge the panes into windows at read time."""
    panes = UpsertTable(
        operators.collect_pane_values(_read_record_stream(spark, data_dir), windows),
        sink_path,
        operators.PANE_KEYS,
    )
    return operators.merge_panes_into_windows(panes.catch_up(), windows)


def stream_window_concat(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness: str | None = None,
    length: float = 10,
    slide: float = 2,
) -> DataFrame:
    """Concatenate values per key over sliding arrival-time windows."""
    windows = SlidingWindows("arrived_at", length, slide, lateness)
    sink_path = Warehouse(spark, output_dir).path("window_concat")
    return operators.joined_values(
        _aggregate_window_values(spark, data_dir, sink_path, windows)
    )


def stream_window_group(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness: str | None = None,
    length: float = 10,
    slide: float = 2,
) -> DataFrame:
    """Collect values per key over sliding arrival-time windows."""
    windows = SlidingWindows("arrived_at", length, slide, lateness)
    return _aggregate_window_values(
        spark, data_dir, Warehouse(spark, output_dir).path("window_group"), windows
    )


def stream_window_sum(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness: str | None = None,
    length: float = 10,
    slide: float = 2,
) -> DataFrame:
    """Sum integer values per key over sliding arrival-time windows."""
    windows = SlidingWindows("arrived_at", length, slide, lateness)
    sums = operators.window_sum_by_key(_read_record_stream(spark, data_dir), windows)
    return UpsertTable(
        sums, Warehouse(spark, output_dir).path("window_sum"), _WINDOW_KEYS
    ).catch_up()


def stream_window_sum_event_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lateness: str | None = None,
    length: float = 10,
    slide: float = 2,
) -> DataFrame:
    """Sum integer values per key over sliding event-time windows; late records update earlier windows."""
    windows = SlidingWindows("event_time", length, slide, lateness)
    sums = operators.window_sum_by_key(_read_record_stream(spark, data_dir), windows)
    sink_path = Warehouse(spark, output_dir).path("window_sum_event_time")
    return UpsertTable(sums, sink_path, _WINDOW_KEYS).catch_up()


def stream_batch_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str = "2 seconds",
) -> DataFrame:
    """Incrementally count the records in each arrival-time ``interval``, per key and in total."""
    batch_start = F.window("arrived_at", interval)["start"].alias("batch_start")
    batch_keys = _read_record_stream(spark, data_dir).select(batch_start, "rec_key")
    key_counts = IncrementalCountTable(
        batch_keys, Warehouse(spark, output_dir).path("batch_counts")
    ).catch_up()
    batch_totals = key_counts.groupBy("batch_start").agg(
        F.sum("n_rows").alias("batch_rows")
    )
    return size_aware_lookup_join(
        key_counts.withColumnRenamed("n_rows", "key_rows"),
        batch_totals,
        ["batch_start"],
    )


def count_arriving_words(
    spark: SparkSession, text_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the saved running word counts from new files in ``text_dir``."""
    counts = operators.running_word_count(read_text_stream(spark, text_dir))
    return UpsertTable(
        counts, Warehouse(spark, output_dir).path("word_counts"), ["word"]
    ).catch_up()


def stream_generate_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 30,
    stream_no: int = 1,
    seed: int = 5,
    steady: bool = False,
) -> DataFrame:
    """Stream random key-value pairs to a table in equal batches, roughly matching the ``kv_records`` row count.

    If ``steady`` is set, emit the same pairs at a fixed rate of one batch's rows per second.
    """
    rows_per_batch = math.ceil(
        read_table(spark, data_dir, "kv_records").count() / n_batches
    )
    pairs = (
        generate_pair_stream(
            spark, max(rows_per_batch, 1), stream_no=stream_no, seed=seed, steady=steady
        )
        .filter(F.col("record_id") < n_batches * rows_per_batch)
        .select("batch_no", "row_no", "rec_key", "rec_value")
    )
    warehouse = Warehouse(spark, output_dir)
    writer = pairs.writeStream.option(
        "checkpointLocation", warehouse.path("load_pairs_checkpoint")
    )
    query = writer.format("parquet").start(warehouse.path("load_pairs"))
    # The rate source's first micro-batch is empty, and each later one spans at least a second.
    run_batches(query, n_batches + 1 if steady else n_batches)
    return warehouse.read("load_pairs", pairs.schema)
