"""Task intervals and concurrency from each run's Spark application log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.parsing import ISO_DATE
from millrace.logs.files import ClusterLogs, run_id
from millrace.operators.joins import size_aware_lookup_join
from millrace.operators.partitioning import get_parallelism
from millrace.storage.scratch import checkpoint

_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ATTEMPT_PATTERN = r"[0-9]{1,9}(?:\.[0-9]+)?"

# The index and regex of each space-separated field parsed from a line such as
# '<date> <time> INFO [<thread>] <class> - Finished task 3.0 in stage 1.0 (TID 9) in 972 ms on w1'.
_FIELDS = {
    "date": (0, ISO_DATE),
    "clock": (1, _TIME_PATTERN),
    "task": (8, _ATTEMPT_PATTERN),
    "stage": (11, _ATTEMPT_PATTERN),
    "millis": (15, "[0-9]{1,9}"),
    "host": (18, "[^ ]+"),
}

_TICKS_PER_CHUNK = 10_000


def _parse_finished_tasks(logs: ClusterLogs) -> DataFrame:
    """Parse 'Finished task' lines. Timestamps become epoch seconds, read as UTC regardless of session time zone."""
    field_patterns = dict(_FIELDS.values())
    line_pattern = r"\A" + " ".join(
        field_patterns.get(i, "[^ ]*+") for i in range(max(field_patterns) + 1)
    )
    line = F.col("line")
    return (
        logs.run_files("spark.log")
        .filter(line.contains("Finished task") & line.rlike(line_pattern))
        .filter(F.substring_index(line, " ", 1).try_cast("date").isNotNull())
        .select(run_id(), "line_no", F.split(line, " ").alias("fields"))
        .selectExpr(
            "*", *(f"fields[{i}] AS {name}" for name, (i, _) in _FIELDS.items())
        )
        .selectExpr(
            "run_id",
            "line_no",
            "host",
            "int(substring_index(task, '.', 1)) AS task_no",
            "int(substring_index(stage, '.', 1)) AS stage_no",
            "unix_seconds(timestamp(date || 'T' || clock || 'Z')) AS finish",
            "int(millis) div 1000 AS seconds",
        )
    )


def task_intervals(logs: ClusterLogs) -> DataFrame:
    """Return each finished task's start and finish, in whole seconds since the run's earliest task start."""
    tasks = checkpoint(
        _parse_finished_tasks(logs).withColumn(
            "start", F.col("finish") - F.col("seconds")
        )
    )
    run_start_times = tasks.groupBy("run_id").agg(F.min("start").alias("origin"))
    return size_aware_lookup_join(tasks, run_start_times, ["run_id"]).selectExpr(
        "run_id",
        "line_no",
        "host",
        "task_no",
        "stage_no",
        "start - origin AS start_second",
        "finish - origin AS finish_second",
    )


def task_concurrency(intervals: DataFrame) -> DataFrame:
    """Count the running tasks per host for every second from 0 through the host's last task finish.

    Start and finish events are pre-aggregated into a net change per second, so each host's window
    partition has at most one row per second of the run, regardless of the number of tasks.
    """
    deltas = (
        intervals.selectExpr(
            "run_id",
            "host",
            "stack(3, 0L, 0, start_second, 1, finish_second, -1) AS (since, change)",
        )
        .groupBy("run_id", "host", "since")
        .agg(F.sum("change").alias("change"))
    )
    host_window = Window.partitionBy("run_id", "host").orderBy("since")
    time_ranges = deltas.withColumns(
        {
            "running_tasks": F.sum("change").over(
                host_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "until": F.coalesce(F.lead("since").over(host_window) - 1, "since"),
        }
    )
    # A few ranges can explode into very many rows, so repartition them in bounded chunks to avoid skew.
    chunk_expr = f"explode(sequence(since, until, {_TICKS_PER_CHUNK})) AS piece"
    tick_expr = f"explode(sequence(piece, least(until, piece + {_TICKS_PER_CHUNK - 1}))) AS tick"
    time_bucket = F.expr(f"piece div {_TICKS_PER_CHUNK}")
    return (
        time_ranges.selectExpr("*", chunk_expr)
        .repartition(
            get_parallelism(intervals.sparkSession), "run_id", "host", time_bucket
        )
        .selectExpr("run_id", "host", tick_expr, "running_tasks")
    )
