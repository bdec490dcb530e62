"""Log directory layout, and extraction of the run, host and job from file paths."""

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.parsing import matches
from millrace.operators.joins import size_aware_lookup_join
from millrace.operators.ordering import LineOrder
from millrace.operators.projection import with_columns_computed_once
from millrace.storage.warehouse import Warehouse

# In '<run_id>/hosts', MASTER_LINE names the master and lines from FIRST_WORKER_LINE onward name workers.
MASTER_LINE = 2
FIRST_WORKER_LINE = 5

# Monitor log paths have the form '<run_id>/<host>/<tool>-query-<job>.log'.
_MONITOR_LOG_PATTERN = r"[^/]+/[^/]+/(?!-query-)[^/]+?-query-[^/]+\.log"
MONITOR_KEYS = ("run_id", "host", "job")


def run_id() -> Column:
    return F.substring_index("file_path", "/", 1).alias("run_id")


def _host_from_path() -> Column:
    return F.expr("substring_index(substring_index(file_path, '/', 2), '/', -1)").alias(
        "host"
    )


def _tool_from_path() -> Column:
    return F.expr(
        "substring_index(substring_index(file_path, '/', -1), '-query-', 1)"
    ).alias("tool")


def _job_from_path() -> Column:
    return F.regexp_extract("file_path", r"-query-([^/]+)\.log\z", 1).alias("job")


def extract_monitor_keys() -> list[Column]:
    """Extract the run, host and job from a monitor log's path."""
    return [run_id(), _host_from_path(), _job_from_path()]


def _is_run_file(name: str) -> Column:
    path, parts = F.col("file_path"), name.split("*")
    # The substring predicate is pushed down to the scan, so most rows skip the regex.
    return path.contains(f"/{parts[0]}") & matches(
        path, "[^/]+/" + "[^/]+".join(map(re.escape, parts))
    )


def _is_monitor_log(tool: str) -> Column:
    path = F.col("file_path")
    return path.contains(f"/{tool}-query-") & matches(
        path, rf"[^/]+/[^/]+/{re.escape(tool)}-query-[^/]+\.log"
    )


class ClusterLogs:
    """Log lines from any number of runs, with paths relative to the runs' parent directory."""

    def __init__(self, lines: DataFrame):
        self.lines = lines

    @cached_property
    def order(self) -> LineOrder:
        return LineOrder.of(self.lines)

    def _of_kind(self, kind: str, predicate: Column) -> DataFrame:
        return self.lines.filter(
            F.col("kind") == kind if "kind" in self.lines.columns else predicate
        ).drop("kind")

    def run_files(self, name: str) -> DataFrame:
        """Return the lines of files matching ``<run_id>/<name>``, where ``*`` is a wildcard."""
        return self._of_kind(name, _is_run_file(name))

    def monitor(self, tool: str) -> DataFrame:
        """Return one tool's log lines across all runs, hosts and jobs."""
        return self._of_kind(tool, _is_monitor_log(tool))

    def sorted_out(
        self, run_files: Sequence[str], tools: Sequence[str]
    ) -> "ClusterLogs":
        """Copy the selected logs in one scan, partitioned by kind so each parser reads only its partition."""
        filters = {name: _is_run_file(name) for name in run_files} | {
            tool: _is_monitor_log(tool) for tool in tools
        }
        kind = F.coalesce(
            *(F.when(predicate, name) for name, predicate in filters.items())
        )
        selected_lines = with_columns_computed_once(self.lines, kind=kind).dropna(
            subset="kind"
        )
        return ClusterLogs(
            Warehouse(self.lines.sparkSession).replace("logs", selected_lines, ["kind"])
        )


def parse_host_roles(logs: ClusterLogs) -> DataFrame:
    """Return the ``host_role`` per run and listed host. A host listed in both roles counts as a worker."""
    line_no = F.col("line_no")
    role = F.when(F.max(line_no) >= FIRST_WORKER_LINE, "worker").otherwise("master")
    return (
        logs.run_files("hosts")
        .filter((line_no == MASTER_LINE) | (line_no >= FIRST_WORKER_LINE))
        .groupBy(run_id(), F.substring_index("line", " ", 1).alias("host"))
        .agg(role.alias("host_role"))
    )


def tag_monitor_lines(logs: ClusterLogs) -> DataFrame:
    """Tag every monitor log line with its run, host, tool, job and host role (null if unknown)."""
    path = F.col("file_path")
    tagged = logs.lines.filter(
        path.contains("-query-") & matches(path, _MONITOR_LOG_PATTERN)
    ).select("*", run_id(), _host_from_path(), _tool_from_path(), _job_from_path())
    return size_aware_lookup_join(
        tagged, parse_host_roles(logs), ["run_id", "host"], "left"
    ).select(
        "file_path", "line_no", "run_id", "host", "tool", "job", "host_role", "line"
    )
