import pytest

from millrace.logs.files import ClusterLogs
from millrace.operators import ordering
from millrace.plans import logs, logs_sql
from millrace.session import create_small_dataframe
from millrace.sources.tables import read_table
from millrace.stats.summaries import summarize_distribution
from millrace.storage.warehouse import Warehouse
from tests.odd_rows import LOGS, task_finished_line
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_line_rows,
    get_job_result,
    write_tables,
    write_text_files,
)

JOBS = {
    logs.tag_cluster_logs: logs_sql.TAGGED_LINES,
    logs.task_intervals: logs_sql.TASK_INTERVALS,
    logs.task_concurrency: logs_sql.TASK_CONCURRENCY,
    logs.disk_utilization: logs_sql.DISK_UTILIZATION,
    logs.jvm_metrics: logs_sql.JVM_METRICS,
    logs.network_metrics: logs_sql.NETWORK_METRICS,
    logs.resource_timeline: logs_sql.RESOURCE_TIMELINE,
    logs.batch_latency_summary: logs_sql.BATCH_LATENCIES,
    logs.trial_metrics: logs_sql.TRIAL_METRICS,
    logs.trial_summary: logs_sql.TRIAL_SUMMARY,
    logs.sql_query_times: logs_sql.QUERY_TIMES,
}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(
        get_job_result(spark, job, data_dir, among=JOBS), JOBS[job], data_dir
    )


def test_timeline_does_not_depend_on_chunk_size(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(ordering, "CHUNK_LINES", 7)
    assert_matches_sql(
        logs.resource_timeline(spark, sample_dir),
        logs_sql.RESOURCE_TIMELINE,
        sample_dir,
    )


def test_timeline_from_log_files_overwrites_previous_output(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "out"
    write_text_files(
        output_dir,
        {
            "timelines/run_id_label=old/host_label=w/job_label=1/part-0.csv": [
                "an earlier run"
            ]
        },
    )
    timeline = logs.timeline_from_log_files(
        spark, write_text_files(tmp_path / "in", LOGS), str(output_dir)
    )
    assert_matches_sql(timeline, logs_sql.RESOURCE_TIMELINE, odd_dir)

    (csv_path,) = output_dir.glob("timelines/*/*/*/*.csv")
    assert (
        csv_path.parent
        == output_dir / "timelines/run_id_label=r1/host_label=w1/job_label=3a"
    )
    assert (
        csv_path.read_text().splitlines()[1]
        == "r1,w1,3a,0,50.0,1.5,85.5,1.0,,,,1.5,2.0,1.0,1.0,2"
    )
    assert spark.read.parquet(str(output_dir / "timeline_network")).count() == 6


def test_timeline_reads_each_line_once(spark, odd_dir):
    lines = read_table(spark, odd_dir, "cluster_logs")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    logs.write_timelines(
        Warehouse(spark), ClusterLogs(lines.mapInArrow(count_rows, lines.schema))
    ).collect()
    assert rows_read.value == lines.count()


def test_output_is_partitioned_by_series_and_preserves_key_values(spark, tmp_path):
    hosts = ["h" * 200, *(f"w{n}" for n in range(510))]
    files = {f"0017/{host}/disk-query-1.log": ["Device:", "xvdb 5"] for host in hosts}
    result = logs.disk_utilization(
        spark,
        write_tables(tmp_path / "in", cluster_logs=to_line_rows(files)),
        str(tmp_path),
    )
    assert len(
        list(tmp_path.glob("disk_utilization/run_id_label=*/host_label=*/job_label=*"))
    ) == len(hosts)
    stored = spark.read.parquet(str(tmp_path / "disk_utilization")).select(
        result.columns
    )
    assert_rows_equal(stored, [("0017", host, "1", 0, 5.0) for host in hosts])


def test_concurrency_covers_long_idle_periods(spark, tmp_path):
    log_lines = [
        task_finished_line("2024-01-01 10:00:05", 3500, "w1"),
        task_finished_line("2024-01-01 10:00:06", 2000, "w1"),
        task_finished_line("2024-01-01 20:00:02", 1000, "w1"),
    ]
    data_dir = write_tables(
        tmp_path, cluster_logs=to_line_rows({"r/spark.log": log_lines})
    )
    counts = logs.task_concurrency(spark, data_dir).select("tick", "running_tasks")
    assert_rows_equal(counts, enumerate([1, 1, 2, 1, *[0] * 35_995, 1, 0]))


def test_duplicate_json_keys_use_last_value(spark, tmp_path):
    records = [
        'results: {"testName":"t","results":[{"a":1,"a":2,"b":3,"b":"x"}]}',
        'results: {"testName":"t","results":[NaN]}',
    ]
    data_dir = write_tables(
        tmp_path, cluster_logs=to_line_rows({"r/trials.txt": records})
    )
    assert_rows_equal(logs.trial_metrics(spark, data_dir), [("r", 1, 1, "a", "t", 2.0)])


def test_percentiles_use_higher_value_without_interpolation(spark):
    df = create_small_dataframe(spark, [(4.0,), (2.0,), (1.0,), (3.0,)], "x double")
    summary = summarize_distribution(df, [], "x", [25, 50, 75, 100])
    assert_rows_equal(summary, [(4, 2.5, 1.25**0.5, 1.0, 2.0, 3.0, 4.0, 4.0, 4.0)])
