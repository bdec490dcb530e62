"""Jobs that parse raw benchmark logs into time series, timelines and summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.logs import files, monitors, tasks, timings
from millrace.logs.files import ClusterLogs
from millrace.logs.series import (
    build_partitioned_writer,
    get_sort_columns,
    write_series,
)
from millrace.session import run_concurrently
from millrace.sources.lines import read_lines
from millrace.sources.tables import read_table
from millrace.storage.scratch import checkpoint
from millrace.storage.warehouse import Warehouse


def _read_logs(spark: SparkSession, data_dir: str) -> ClusterLogs:
    return ClusterLogs(read_table(spark, data_dir, "cluster_logs"))


def _compute_task_concurrency(logs: ClusterLogs) -> DataFrame:
    return tasks.task_concurrency(tasks.task_intervals(logs))


def tag_cluster_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every monitoring log line with its run, host, tool, job and host role."""
    return files.tag_monitor_lines(_read_logs(spark, data_dir))


def task_intervals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the start and end times of completed tasks, and write them per run and host."""
    intervals = tasks.task_intervals(_read_logs(spark, data_dir))
    return write_series(Warehouse(spark, output_dir), "task_intervals", intervals)


def task_concurrency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count running tasks per host and second, and write the counts per run and host."""
    return write_series(
        Warehouse(spark, output_dir),
        "task_concurrency",
        _compute_task_concurrency(_read_logs(spark, data_dir)),
    )


def disk_utilization(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    devices: Sequence[str] = monitors.DATA_DISKS,
) -> DataFrame:
    """Write the mean utilization of the data disks as a time series per run, host and job."""
    series = monitors.disk_utilization(_read_logs(spark, data_dir), devices)
    return write_series(Warehouse(spark, output_dir), "disk_utilization", series)


def jvm_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write executor and DataNode heap, CPU and GC metrics per run, host and job."""
    series = monitors.jvm_metrics(_read_logs(spark, data_dir))
    return write_series(Warehouse(spark, output_dir), "jvm_metrics", series)


def network_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write executor and DataNode network traffic as a time series per run, host and job."""
    series = monitors.network_metrics(_read_logs(spark, data_dir))
    return write_series(Warehouse(spark, output_dir), "network_metrics", series)


def write_timelines(warehouse: Warehouse, logs: ClusterLogs) -> DataFrame:
    """Overwrite the four sorted time series tables and the timelines (one CSV per run, worker and job)."""
    logs = logs.sorted_out(
        run_files=("hosts", "spark.log"), tools=("disk", "jvmtop", "net")
    )

    def write_sorted_table(name: str, series: DataFrame) -> DataFrame:
        return warehouse.replace(
            f"timeline_{name}", series.sortWithinPartitions(*get_sort_columns(series))
        )

    def write_jvm_and_network_metrics() -> tuple[DataFrame, DataFrame]:
        jvm = write_sorted_table("jvm", monitors.jvm_metrics(logs))
        return jvm, write_sorted_table("network", monitors.network_metrics(logs, jvm))

    (jvm, network), concurrency, disk = run_concurrently(
        warehouse.spark,
        [
            write_jvm_and_network_metrics,
            lambda: write_sorted_table("tasks", _compute_task_concurrency(logs)),
            lambda: write_sorted_table("disk", monitors.disk_utilization(logs)),
        ],
    )
    timelines = checkpoint(
        monitors.build_resource_timeline(
            files.parse_host_roles(logs), disk, jvm, network, concurrency
        )
    )
    build_partitioned_writer(timelines).csv(warehouse.path("timelines"), header=True)
    return timelines


def resource_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each worker's per-second timeline of disk, memory, CPU, network and task metrics."""
    return write_timelines(Warehouse(spark, output_dir), _read_logs(spark, data_dir))


def timeline_from_log_files(
    spark: SparkSession, log_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build worker timelines from a directory of raw log files, with one subdirectory per run."""
    return write_timelines(
        Warehouse(spark, output_dir), ClusterLogs(read_lines(spark, log_dir))
    )


def batch_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize batch latency for each streaming run, excluding its ten warm-up batches."""
    return timings.batch_latency_summary(_read_logs(spark, data_dir))


def trial_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON result records of all runs into one table of per-trial metrics."""
    return timings.trial_metrics(_read_logs(spark, data_dir))


def trial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each workload's metrics across all runs, excluding the two warm-up trials."""
    return timings.trial_summary(trial_metrics(spark, data_dir))


def sql_query_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each run's query duration from the statement timings in its output."""
    return timings.sql_query_times(_read_logs(spark, data_dir))
