"""DuckDB SQL for the results of the log jobs."""

from millrace.plans.parsing_sql import plain_number, tokens

_TOKENS = tokens("line", r" \t")
_FILE_WINDOW_SPEC = "PARTITION BY run_id, host, job ORDER BY line_no"


def _run_files_sql(filename_pattern: str) -> str:
    return f"""(SELECT *, split(file_path, '/')[1] AS run_id FROM cluster_logs
                WHERE regexp_full_match(file_path, '[^/]+/{filename_pattern}'))"""


TAGGED_LINES = f"""
WITH named AS (
    SELECT *, split(file_path, '/') AS parts, instr(parts[3], '-query-') AS cut,
           parts[1] AS run_id, parts[2] AS host, left(parts[3], cut - 1) AS tool,
           left(substr(parts[3], cut + 7), -4) AS job
    FROM cluster_logs WHERE file_path LIKE '%.log'
), roles AS (
    SELECT run_id, split(line, ' ')[1] AS host,
           max(CASE WHEN line_no >= 5 THEN 'worker' WHEN line_no = 2 THEN 'master' END) AS host_role
    FROM {_run_files_sql("hosts")} GROUP BY ALL
)
SELECT file_path, line_no, run_id, host, tool, job, host_role, line
FROM named LEFT JOIN roles USING (run_id, host)
WHERE len(parts) = 3 AND cut > 1 AND '' NOT IN (run_id, host, job)
"""

TASK_INTERVALS = rf"""
WITH tasks AS (
    SELECT run_id, line_no, f, epoch(try_strptime(f[1] || f[2], '%Y-%m-%d%H:%M:%S'))::BIGINT AS finish,
           finish - try_cast(f[16] AS BIGINT) // 1000 AS start
    FROM (SELECT *, split(line, ' ') AS f FROM {_run_files_sql("spark[.]log")})
    WHERE contains(line, 'Finished task') AND f[19] <> '' AND regexp_full_match(f[16], '\d{{1,9}}')
      AND regexp_full_match(f[1] || ' ' || f[2], '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
      AND regexp_full_match(f[9] || ' ' || f[12], '\d{{1,9}}(\.\d+)? \d{{1,9}}(\.\d+)?')
)
SELECT run_id, line_no, f[19] AS host, split(f[9], '.')[1]::INT AS task_no,
       split(f[12], '.')[1]::INT AS stage_no,
       start - min(start) OVER (PARTITION BY run_id) AS start_second,
       finish - min(start) OVER (PARTITION BY run_id) AS finish_second
FROM tasks WHERE finish IS NOT NULL
"""

TASK_CONCURRENCY = f"""
WITH intervals AS ({TASK_INTERVALS}), ticks AS (
    SELECT run_id, host, unnest(range(max(finish_second) + 1)) AS tick
    FROM intervals GROUP BY run_id, host
)
SELECT run_id, host, tick,
       count(*) FILTER (start_second <= tick AND tick < finish_second) AS running_tasks
FROM ticks JOIN intervals USING (run_id, host) GROUP BY ALL
"""


def _monitor_lines_sql(tool: str) -> str:
    return f"(SELECT *, {_TOKENS} AS t FROM ({TAGGED_LINES}) WHERE tool = '{tool}')"


DISK_UTILIZATION = f"""
SELECT run_id, host, job, tick,
       avg({plain_number("t[-1]")}) FILTER (t[1] IN ('xvdb', 'xvdc')) AS disk_util
FROM (SELECT *, count(*) FILTER (line LIKE 'Device%') OVER ({_FILE_WINDOW_SPEC}) - 1 AS tick
      FROM {_monitor_lines_sql("disk")})
WHERE tick >= 0 GROUP BY ALL
"""

_PROCESS_COLUMNS = ", ".join(
    f"arg_max({field}, line_no) FILTER (process = '{process}') AS {process}_{field}"
    for fields in (["pid"], ["heap", "cpu", "gc"])
    for process in ("executor", "datanode")
    for field in fields
)

JVM_METRICS = rf"""
WITH readings AS (
    SELECT *, count(*) FILTER (len(t) = 0) OVER ({_FILE_WINDOW_SPEC}) AS block,
           CASE WHEN contains(line, 'ExecutorBackend') THEN 'executor'
                WHEN contains(line, 'tanode.DataNode') THEN 'datanode' END AS process,
           try_cast(regexp_extract(t[1], '^\d{{1,9}}$') AS INT) AS pid,
           {plain_number("t[3]", "m")} AS heap, {plain_number("t[7]", "%")} AS cpu,
           {plain_number("t[8]", "%")} AS gc
    FROM {_monitor_lines_sql("jvmtop")}
)
SELECT run_id, host, job,
       row_number() OVER (PARTITION BY run_id, host, job ORDER BY block) - 1 AS tick,
       {_PROCESS_COLUMNS}
FROM readings WHERE process IS NOT NULL AND pid + heap + cpu + gc IS NOT NULL
GROUP BY run_id, host, job, block
"""

_TRAFFIC_COLUMNS = ", ".join(
    f"coalesce(sum({direction}) FILTER (process = '{process}'), 0) AS {process}_{direction}"
    for process in ("executor", "datanode")
    for direction in ("sent", "received")
)

NETWORK_METRICS = f"""
WITH pids AS (
    SELECT run_id, host, job, arg_max(executor_pid, tick) AS executor,
           arg_max(datanode_pid, tick) AS datanode
    FROM ({JVM_METRICS}) GROUP BY ALL
), readings AS (
    SELECT *, count(*) FILTER (len(t) = 0)
                  OVER ({_FILE_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS tick,
           {plain_number("t[-2]")} AS sent, {plain_number("t[-1]")} AS received,
           CASE WHEN sent + received IS NULL THEN NULL
                WHEN contains(line, '/' || executor || '/') THEN 'executor'
                WHEN contains(line, '/' || datanode || '/') OR contains(line, ':50010')
                THEN 'datanode' END AS process
    FROM {_monitor_lines_sql("net")} JOIN pids USING (run_id, host, job)
    WHERE executor IS NOT NULL AND datanode IS NOT NULL
)
SELECT run_id, host, job, tick, {_TRAFFIC_COLUMNS} FROM readings GROUP BY ALL
"""

RESOURCE_TIMELINE = f"""
SELECT * EXCLUDE (executor_pid, datanode_pid)
FROM ({DISK_UTILIZATION})
JOIN ({JVM_METRICS}) USING (run_id, host, job, tick)
JOIN ({NETWORK_METRICS}) USING (run_id, host, job, tick)
JOIN ({TASK_CONCURRENCY}) USING (run_id, host, tick)
SEMI JOIN (FROM ({TAGGED_LINES}) WHERE host_role = 'worker') USING (run_id, host)
"""

_PERCENTILES = ", ".join(
    f"list(seconds ORDER BY seconds)[{percentile} * count(*) // 100 + 1] AS p{percentile}"
    for percentile in (25, 50, 75, 90, 95, 99)
)

BATCH_LATENCIES = rf"""
WITH batches AS (
    SELECT run_id, try_cast(regexp_extract(line, '\(execution: (\d+(\.\d+)?) s\)$', 1) AS DOUBLE)
               AS seconds
    FROM {_run_files_sql("batches[.]txt")} WHERE seconds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY line_no) > 10
)
SELECT run_id, count(*) AS n_batches, avg(seconds) AS mean_seconds,
       stddev_pop(seconds) AS stddev_seconds, min(seconds) AS min_seconds, {_PERCENTILES},
       max(seconds) AS max_seconds
FROM batches GROUP BY run_id
"""

TRIAL_METRICS = f"""
WITH records AS (
    SELECT run_id, line_no,
           try_cast(regexp_extract(line, '^(results|jsonResults): (.+)', 2) AS JSON) AS record
    FROM {_run_files_sql("trials[.]txt")}
), trials AS (
    SELECT run_id, line_no, record ->> 'testName' AS test_name,
           unnest(record -> '$.results[*]') AS trial,
           generate_subscripts(record -> '$.results[*]', 1)::INT AS trial_no
    FROM records WHERE json_type(record, '$.testName') = 'VARCHAR'
), members AS (
    SELECT *, trial -> metric AS member
    FROM (SELECT *, unnest(list_distinct(json_keys(trial))) AS metric FROM trials)
    UNION ALL SELECT *, 'time', trial FROM trials
)
SELECT run_id, line_no, trial_no, metric, test_name, member::DOUBLE AS metric_value
FROM members WHERE json_type(member) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
"""

TRIAL_SUMMARY = f"""
SELECT test_name, metric, count(*) AS n_trials, avg(metric_value) AS mean_value,
       stddev_pop(metric_value) AS stddev_value, min(metric_value) AS min_value,
       list(metric_value ORDER BY metric_value)[count(*) // 2 + 1] AS median_value,
       max(metric_value) AS max_value
FROM ({TRIAL_METRICS}) WHERE trial_no > 2 GROUP BY test_name, metric
"""

_AFTER_COLON = "split(substr(line, nullif(instr(line, ': '), 0) + 2), ' ')[1]"

QUERY_TIMES = f"""
WITH files AS (
    SELECT run_id, split(file_path, '/')[2][9:-5] AS job, count(seconds) AS n_timings,
           list(seconds ORDER BY line_no) FILTER (seconds IS NOT NULL) AS times
    FROM (SELECT *, CASE WHEN contains(line, 'Time') AND NOT regexp_matches(line, 'INFO|MapReduce')
                         THEN {plain_number(_AFTER_COLON)} END AS seconds
          FROM {_run_files_sql("timings-[^/]+[.]txt")})
    GROUP BY ALL
)
SELECT run_id, job, n_timings,
       CASE WHEN NOT contains(job, '4') THEN times[-1]
            WHEN n_timings >= 4 THEN times[-3] + times[-1] END AS query_seconds
FROM files
"""
