import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.plans import streams, streams_sql
from millrace.session import CLUSTER_SETTINGS, create_small_dataframe
from millrace.sources.tables import read_table
from millrace.streaming import operators
from millrace.streaming.sinks import IncrementalCountTable, UpsertTable
from millrace.streaming.sources import read_table_stream
from tests.odd_rows import RECORDS, at
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    get_job_result,
    to_sorted_rows,
    write_text_files,
)

JOBS = {
    streams.stream_running_sum: streams_sql.RUNNING_SUMS,
    streams.stream_window_concat: streams_sql.WINDOW_JOINED_VALUES,
    streams.stream_window_group: streams_sql.WINDOW_VALUES,
    streams.stream_window_sum: streams_sql.WINDOW_SUMS,
    streams.stream_window_sum_event_time: streams_sql.WINDOW_SUMS_BY_EVENT_TIME,
    streams.stream_batch_counts: streams_sql.BATCH_COUNTS,
}


def append_records(data_dir, records) -> str:
    table_dir = data_dir / "kv_records.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table("kv_records", records),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, sample_dir, job):
    assert_matches_sql(
        get_job_result(spark, job, sample_dir, among=JOBS), JOBS[job], sample_dir
    )


@pytest.mark.parametrize("job", JOBS)
def test_restart_with_late_records_matches_single_run(spark, tmp_path, job):
    for batch in (RECORDS[::-2], RECORDS[-2::-2]):
        data_dir = append_records(tmp_path / "in", batch)
        result = job(spark, data_dir, str(tmp_path / "out"))
        assert_matches_sql(result, JOBS[job], data_dir)
    assert_matches_sql(job(spark, data_dir, str(tmp_path / "out")), JOBS[job], data_dir)


def test_backlog_is_processed_one_file_per_batch_with_state_on_disk(
    spark, tmp_path, configure
):
    configure(CLUSTER_SETTINGS)
    for start in range(3):
        data_dir = append_records(tmp_path / "in", RECORDS[start::3])
    sums = operators.running_sum_by_key(
        read_table_stream(spark, data_dir, "kv_records", files_per_batch=1)
    )
    table = UpsertTable(sums, str(tmp_path / "out"), ["rec_key"], snapshot_every=2)
    assert_matches_sql(table.catch_up(), streams_sql.RUNNING_SUMS, data_dir)
    assert len(list(tmp_path.glob("out/rows/batch_id=*"))) == 3


def test_watermark_drops_late_records(spark, tmp_path):
    for record_id, second in enumerate((0, 1000, 1001, 1)):
        data_dir = append_records(
            tmp_path / "in", [(record_id, 1, at(second), at(second), "k", "1")]
        )
        sums = streams.stream_window_sum_event_time(
            spark, data_dir, str(tmp_path / "out"), "1 minute"
        )
    assert sum(row.total for row in sums.collect()) == 3 * 5


def test_operators_accept_batch_dataframes(spark, odd_dir):
    records = read_table(spark, odd_dir, "kv_records")
    windows = operators.SlidingWindows()
    grouped = operators.merge_panes_into_windows(
        operators.collect_pane_values(records, windows), windows
    )
    assert_matches_sql(grouped, streams_sql.WINDOW_VALUES, odd_dir)


@pytest.mark.parametrize(("length", "slide"), [(7, 3), (0.5, 0.5)])
def test_pane_based_windows_match_direct_aggregation(spark, odd_dir, length, slide):
    records = read_table(spark, odd_dir, "kv_records").dropna(subset="rec_value")
    expected = operators.SlidingWindows("arrived_at", length, slide).aggregate_by_key(
        records, n_values=F.count("*")
    )
    grouped = streams.stream_window_group(spark, odd_dir, length=length, slide=slide)
    assert_rows_equal(grouped.drop("rec_values"), to_sorted_rows(expected))


def test_salted_panes_limit_state_row_size_for_hot_key(spark):
    records = spark.range(20_000).selectExpr(
        "id AS record_id",
        "timestamp_millis(id) AS arrived_at",
        "'hot' AS rec_key",
        "'v' AS rec_value",
    )
    panes = operators.collect_pane_values(records, operators.SlidingWindows())
    assert panes.selectExpr(
        "max(size(entries)) < 100", "sum(size(entries))"
    ).first() == (True, 20_000)


def test_separate_inputs_are_merged_with_one_source_each(spark, tmp_path, odd_dir):
    first_dir, second_dir = (
        append_records(tmp_path / str(start), RECORDS[start::2]) for start in range(2)
    )
    sums = streams.stream_running_sum(spark, first_dir, str(tmp_path), [second_dir])
    assert_matches_sql(sums, streams_sql.RUNNING_SUMS, odd_dir)
    assert len(list(tmp_path.glob("running_sum/checkpoint/sources/*"))) == 2


def test_incremental_count_table_counts_globally_and_by_partition(
    spark, odd_dir, tmp_path
):
    records = read_table_stream(spark, odd_dir, "kv_records")
    assert_rows_equal(
        IncrementalCountTable(records.select(), str(tmp_path / "total")).catch_up(),
        [(len(RECORDS),)],
    )
    by_partition = records.select(F.spark_partition_id().alias("partition_no"))
    assert_rows_equal(
        IncrementalCountTable(by_partition, str(tmp_path / "parts")).catch_up(),
        [(0, len(RECORDS))],
    )


def test_word_counts_persist_across_restarts(spark, tmp_path):
    for run_number, expected_total in ((1, 1), (2, 3), (3, 6)):
        input_dir = write_text_files(
            tmp_path / "in", {f"file-{run_number}": ["word " * run_number, "", "a\tb"]}
        )
        counts = streams.count_arriving_words(spark, input_dir, str(tmp_path / "out"))
        assert_rows_equal(counts, [("word", expected_total), ("a\tb", run_number)])


def test_sink_writes_are_idempotent_across_replays_and_snapshots(spark, tmp_path):
    batches = [
        create_small_dataframe(
            spark, [(None, n), (f"k{n % 2}", 0)], "key string, n int"
        )
        for n in range(4)
    ]
    upsert_table = UpsertTable(
        batches[0], str(tmp_path / "latest"), ["key"], snapshot_every=2
    )
    count_table = IncrementalCountTable(
        batches[0].select("key"), str(tmp_path / "ledger"), snapshot_every=2
    )
    assert upsert_table.read().isEmpty()
    for batch_id in (0, 1, 2, 2, 3, 3):
        upsert_table.write(batches[batch_id], batch_id)
        count_table.write(batches[batch_id].select("key"), batch_id)
    assert_rows_equal(upsert_table.read(), [(None, 3), ("k0", 0), ("k1", 0)])
    assert_rows_equal(count_table.read(), [(None, 4), ("k0", 2), ("k1", 2)])
    assert not any("batch_id=1" in path for path in count_table.read().inputFiles())


def test_load_generator_emits_equal_sized_batches_of_seeded_uniform_pairs(
    spark, sample_dir
):
    def generate(**options):
        return to_sorted_rows(
            streams.stream_generate_pairs(spark, sample_dir, n_batches=3, **options)
        )

    pairs = generate()
    rows_per_batch = -(-read_table(spark, sample_dir, "kv_records").count() // 3)
    assert sorted(pair[:2] for pair in pairs) == [
        (b, r) for b in range(3) for r in range(rows_per_batch)
    ]
    for column_index, upper_bound in ((2, 100_000), (3, 1_000_000)):
        bin_fractions = np.bincount(
            [int(pair[column_index]) * 10 // upper_bound for pair in pairs]
        ) / len(pairs)
        assert bin_fractions == pytest.approx([0.1] * 10, abs=0.02)
    assert generate(steady=True) == pairs != generate(stream_no=2)
