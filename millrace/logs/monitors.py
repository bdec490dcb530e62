"""Disk, process and network time series parsed from host monitor logs, and their combined timeline.

Each series has one row per ``(run_id, host, job, tick)``, where ``tick`` is the sample index in a log.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.parsing import PLAIN_NUMBER, extract_number, matches
from millrace.logs.files import MONITOR_KEYS, ClusterLogs, extract_monitor_keys
from millrace.operators.joins import size_aware_lookup_join
from millrace.storage.scratch import checkpoint

DATA_DISKS = ("xvdb", "xvdc")

# Substrings that identify the executor and DataNode in process monitor logs, and the DataNode's port.
EXECUTOR_MARKER = "ExecutorBackend"
DATANODE_MARKER = "tanode.DataNode"
DATANODE_PORT = ":50010"

_PROCESSES = ("executor", "datanode")
JVM_METRIC_COLUMNS = [
    f"{process}_{name}" for process in _PROCESSES for name in ("heap", "cpu", "gc")
]
NETWORK_METRIC_COLUMNS = [
    f"{process}_{name}" for process in _PROCESSES for name in ("sent", "received")
]

_WHITESPACE_PATTERN = r"[ \t]++"
_TOKEN_PATTERN = r"[^ \t]++"
# '<pid> <class> <heap>m <max>m <other>m n/a <cpu>% <gc>% ...'
_PROCESS_FIELD_PATTERNS = (
    "[0-9]{1,9}",
    _TOKEN_PATTERN,
    f"{PLAIN_NUMBER}m",
    _TOKEN_PATTERN,
    _TOKEN_PATTERN,
    _TOKEN_PATTERN,
    f"{PLAIN_NUMBER}%",
    f"{PLAIN_NUMBER}%",
)
_PROCESS_LINE_PATTERN = (
    rf"\A[ \t]*+{_WHITESPACE_PATTERN.join(_PROCESS_FIELD_PATTERNS)}(?![^ \t])"
)


def _is_blank() -> Column:
    return matches(F.col("line"), r"[ \t]*+")


def _tokenize_line() -> Column:
    return F.regexp_extract_all("line", F.lit(_TOKEN_PATTERN), 0)


def disk_utilization(
    logs: ClusterLogs, devices: Sequence[str] = DATA_DISKS
) -> DataFrame:
    """Compute the mean percent utilization of ``devices`` per sample. A 'Device' line starts each sample."""
    line = F.col("line")
    device_pattern = rf"\A[ \t]*+(?:{'|'.join(map(re.escape, devices))})[ \t]"
    is_header = line.startswith("Device")
    utilization = extract_number(
        line, rf"{device_pattern}(?s:.*[ \t])?({PLAIN_NUMBER})[ \t]*+\z"
    )
    readings = (
        logs.monitor("disk")
        .filter(is_header | line.rlike(device_pattern))
        .select(
            "file_path",
            "line_no",
            is_header.cast("int").alias("opens"),
            utilization.alias("busy"),
        )
    )
    return (
        logs.order.running(readings, sums={"sample": F.col("opens")})
        .filter("sample > 0")
        .groupBy("file_path", "sample")
        .agg(F.avg("busy").alias("disk_util"))
        .select(
            *extract_monitor_keys(), (F.col("sample") - 1).alias("tick"), "disk_util"
        )
    )


def _parse_process_readings(logs: ClusterLogs) -> DataFrame:
    """Parse well-formed executor and DataNode lines, keeping blank lines with a null ``reading``."""
    line = F.col("line")
    is_executor = line.contains(EXECUTOR_MARKER)
    is_process_line = (is_executor | line.contains(DATANODE_MARKER)) & line.rlike(
        _PROCESS_LINE_PATTERN
    )
    reading = F.expr(
        "CASE WHEN size(tokens) > 0 THEN struct(int(tokens[0]) AS pid, "
        "double(btrim(tokens[2], 'm')) AS heap, double(btrim(tokens[6], '%')) AS cpu, "
        "double(btrim(tokens[7], '%')) AS gc) END"
    )
    return (
        logs.monitor("jvmtop")
        .filter(is_process_line | _is_blank())
        .withColumn("tokens", _tokenize_line())
        .select(
            "file_path",
            "line_no",
            is_executor.alias("is_executor"),
            reading.alias("reading"),
        )
    )


def _latest_reading(column: str) -> Column:
    """Build an aggregate that takes a metric such as 'executor_heap' from that process's last line."""
    process, field = column.split("_")
    process_line_no = f"CASE WHEN reading IS NOT NULL AND is_executor = {process == 'executor'} THEN line_no END"
    return F.expr(f"max_by(reading.{field}, {process_line_no})").alias(column)


def jvm_metrics(logs: ClusterLogs) -> DataFrame:
    """Return the PID and the heap, CPU and GC usage of the executor and DataNode per sample.

    Samples are delimited by blank lines. Each sample uses the last well-formed line per process,
    and samples with no well-formed lines are skipped.
    """
    readings = _parse_process_readings(logs)
    with_block_ids = logs.order.running(
        readings, sums={"block": F.isnull("reading").cast("int")}
    )
    columns = ["executor_pid", "datanode_pid", *JVM_METRIC_COLUMNS]
    samples = (
        with_block_ids.filter(F.isnotnull("reading"))
        .groupBy("file_path", "block")
        .agg(F.min("line_no").alias("line_no"), *map(_latest_reading, columns))
    )
    if logs.order.chunk_lines:
        # A chunked pass reads its input twice, so checkpoint to avoid recomputing the pass above.
        samples = checkpoint(samples)
    numbered = logs.order.running(samples, sums={"sample": F.lit(1)})
    return numbered.select(
        *extract_monitor_keys(), (F.col("sample") - 1).alias("tick"), *columns
    )


def _get_latest_pids(logs: ClusterLogs, jvm: DataFrame | None) -> DataFrame:
    pid_columns = [f"{name}_pid" for name in _PROCESSES]
    if jvm is None:
        pids_by_file = (
            _parse_process_readings(logs)
            .groupBy("file_path")
            .agg(*map(_latest_reading, pid_columns))
        )
        return pids_by_file.select(*extract_monitor_keys(), *pid_columns)
    latest_pids = (
        F.max_by(pid, F.when(F.isnotnull(pid), F.col("tick"))).alias(pid)
        for pid in pid_columns
    )
    return jvm.groupBy(*MONITOR_KEYS).agg(*latest_pids)


def network_metrics(logs: ClusterLogs, jvm: DataFrame | None = None) -> DataFrame:
    """Sum executor and DataNode network traffic per sample. A blank line ends each sample.

    Processes are identified by their latest PIDs in the process log for the same run, host and job.
    A log yields no rows if either PID is unknown. A PID must match exactly, between two slashes.
    Pass the stored ``jvm`` series to avoid parsing the process logs again.
    """
    pids = (
        _get_latest_pids(logs, jvm)
        .dropna()
        .select(
            F.format_string("%s/%s/net-query-%s.log", *MONITOR_KEYS).alias("file_path"),
            *(
                F.format_string("/%d/", f"{name}_pid").alias(f"{name}_mark")
                for name in _PROCESSES
            ),
        )
    )
    line = F.col("line")
    sent, received = (
        F.try_element_at("tokens", F.lit(position)) for position in (-2, -1)
    )
    owning_process = F.when(line.contains(F.col("executor_mark")), "executor").when(
        line.contains(F.col("datanode_mark")) | line.contains(DATANODE_PORT), "datanode"
    )
    has_valid_metrics = matches(sent, PLAIN_NUMBER) & matches(received, PLAIN_NUMBER)
    metric_columns = {
        f"{process}_{name}": F.when(
            F.col("owner") == process, raw_value.cast("double")
        ).otherwise(0.0)
        for process in _PROCESSES
        for name, raw_value in (("sent", sent), ("received", received))
    }
    traffic = (
        size_aware_lookup_join(logs.monitor("net"), pids, ["file_path"])
        .withColumn("tokens", _tokenize_line())
        .withColumn("owner", F.when(has_valid_metrics, owning_process))
        .withColumns({"closes": (F.size("tokens") == 0).cast("int"), **metric_columns})
        .select("file_path", "line_no", "closes", *metric_columns)
    )
    return (
        logs.order.running(traffic, sums={"closed": F.col("closes")})
        .groupBy("file_path", (F.col("closed") - F.col("closes")).alias("tick"))
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
        .select(*extract_monitor_keys(), "tick", *metric_columns)
    )


def build_resource_timeline(
    roles: DataFrame,
    disk: DataFrame,
    jvm: DataFrame,
    network: DataFrame,
    concurrency: DataFrame,
) -> DataFrame:
    """Join each worker's disk, JVM, network and concurrency series, keeping ticks present in all four."""
    sample_keys = [*MONITOR_KEYS, "tick"]
    host_keys = ["run_id", "host"]
    workers = roles.filter(F.col("host_role") == "worker")
    # A run can last far longer than its monitors, so drop the later ticks before the shuffle.
    last_ticks = (
        disk.groupBy(*host_keys)
        .agg(F.max("tick").alias("last_tick"))
        .join(workers, host_keys, "left_semi")
    )
    worker_concurrency = size_aware_lookup_join(
        concurrency, last_ticks, host_keys
    ).filter("tick <= last_tick")
    return (
        disk.join(jvm, sample_keys)
        .join(network, sample_keys)
        .join(worker_concurrency, [*host_keys, "tick"])
        .select(
            *sample_keys,
            "disk_util",
            *JVM_METRIC_COLUMNS,
            *NETWORK_METRIC_COLUMNS,
            "running_tasks",
        )
    )
