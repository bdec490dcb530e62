"""Streaming batch, SQL statement and trial timings parsed from run logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.parsing import PLAIN_NUMBER, extract_number
from millrace.logs.files import ClusterLogs, run_id
from millrace.operators.joins import size_aware_lookup_join
from millrace.operators.ordering import top_k_per_group
from millrace.operators.projection import with_columns_computed_once
from millrace.stats.summaries import summarize_distribution

WARM_UP_BATCHES = 10
WARM_UP_TRIALS = 2
LATENCY_PERCENTILES = (25, 50, 75, 90, 95, 99)

_BATCH_TIME_PATTERN = rf"\(execution: ({PLAIN_NUMBER}) s\)\z"
_STATEMENT_TIME_PATTERN = rf"(?s)\A(?>.*?: )({PLAIN_NUMBER})(?: |\z)"
_RECORD_PREFIX_PATTERN = r"\A(?:results|jsonResults): "

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def batch_latency_summary(
    logs: ClusterLogs, warm_up: int = WARM_UP_BATCHES
) -> DataFrame:
    """Summarize each run's batch processing times, excluding its first ``warm_up`` batches."""
    lines = with_columns_computed_once(
        logs.run_files("batches.txt"),
        seconds=extract_number(F.col("line"), _BATCH_TIME_PATTERN),
    )
    batches = lines.select(run_id(), "line_no", "seconds").dropna(subset="seconds")
    warm_up_cutoffs = (
        top_k_per_group(batches, ["run_id"], ["line_no"], warm_up + 1, "batch_no")
        .filter(F.col("batch_no") > warm_up)
        .select("run_id", F.col("line_no").alias("first_line"))
    )
    measured_batches = size_aware_lookup_join(
        batches, warm_up_cutoffs, ["run_id"]
    ).filter("line_no >= first_line")
    return summarize_distribution(
        measured_batches, ["run_id"], "seconds", LATENCY_PERCENTILES
    ).withColumnsRenamed(
        {
            "n": "n_batches",
            **{name: f"{name}_seconds" for name in ("mean", "stddev", "min", "max")},
        }
    )


def sql_query_times(logs: ClusterLogs) -> DataFrame:
    """Extract each run's query time from the statement timings in ``<run_id>/timings-<job>.txt``.

    The query time is the last timing, except for query 4, which ends with two DROP/CREATE pairs and
    uses the sum of both CREATE timings.
    """
    line = F.col("line")
    is_timing = (
        line.contains("Time") & ~line.contains("INFO") & ~line.contains("MapReduce")
    )
    lines = logs.run_files("timings-*.txt").select(
        "file_path",
        "line_no",
        F.when(is_timing, extract_number(line, _STATEMENT_TIME_PATTERN)).alias("time"),
    )
    counts = lines.groupBy("file_path").agg(F.count("time").alias("n_timings"))
    last_timings = (
        top_k_per_group(
            lines.dropna(), ["file_path"], [F.desc("line_no")], 3, "from_end"
        )
        .groupBy("file_path")
        .agg(
            F.max_by("time", "line_no").alias("last"),
            F.min_by("time", "line_no").alias("third_last"),
        )
    )
    job = F.regexp_extract("file_path", r"(?s)/timings-(.+)\.txt\z", 1)
    total_create_time = F.when(
        F.col("n_timings") >= 4, F.col("third_last") + F.col("last")
    )
    return counts.join(last_timings, "file_path", "left").select(
        run_id(),
        job.alias("job"),
        "n_timings",
        F.when(job.contains("4"), total_create_time)
        .otherwise(F.col("last"))
        .alias("query_seconds"),
    )


def _parse_result_record(text: Column) -> Column:
    """Parse the text as exactly one JSON object, or return null. Keys and string values get an 's' prefix.

    Spark parses both ``1.5`` and ``"1.5"`` into the same string, so the prefix distinguishes them.
    Spark also ignores trailing content after an object, so the text is wrapped in an array that ends
    with a sentinel. The sentinel's key has no prefix, so the input cannot forge it.
    """
    prefixed = F.regexp_replace(text, _JSON_STRING_PATTERN, '"s$1"')
    wrapped = F.concat(F.lit("["), prefixed, F.lit(',{"end":true}]'))
    schema = "array<struct<stestName: string, sresults: array<string>, end: boolean>>"
    # Filtering a one-element array validates the parsed value without parsing it a second time.
    validated = F.filter(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)),
        lambda objects: F.get(objects, 1)["end"],
    )
    return F.get(F.get(validated, 0), 0)


def _with_member_position(member: Column, place: Column) -> Column:
    return F.struct(
        member.key.alias("key"), place.alias("place"), member.value.alias("value")
    )


def trial_metrics(logs: ClusterLogs) -> DataFrame:
    """Return one row per numeric value in the ``results`` of each JSON record in ``<run_id>/trials.txt``.

    A trial that is a bare number is reported as the 'time' metric. Duplicate keys keep their last value.
    """
    line, trial = F.col("line"), F.col("trial")
    lines = logs.run_files("trials.txt").filter(
        line.rlike(_RECORD_PREFIX_PATTERN + r"\s*\{")
    )
    records = (
        with_columns_computed_once(
            lines,
            record=_parse_result_record(
                F.regexp_replace(line, _RECORD_PREFIX_PATTERN, "")
            ),
        )
        .select(run_id(), "line_no", "record.*")
        .filter(F.col("stestName").startswith("s"))
    )
    parsed_trial = F.when(
        trial.startswith("{"), F.from_json(trial, "map<string, string>")
    )
    members = F.coalesce(parsed_trial, F.create_map(F.lit("stime"), trial))
    deduplicate_expr = (
        "filter(members, (member, i) -> NOT member.key <=> get(members, i + 1).key)"
    )
    return (
        records.select("*", F.posexplode("sresults").alias("position", "trial"))
        .withColumn(
            "members",
            F.array_sort(F.transform(F.map_entries(members), _with_member_position)),
        )
        .withColumn("member", F.explode_outer(F.expr(deduplicate_expr)))
        .filter(F.col("member.value").rlike(r"\A[-0-9]"))
        .selectExpr(
            "run_id",
            "line_no",
            "position + 1 AS trial_no",
            "substr(member.key, 2) AS metric",
            "substr(stestName, 2) AS test_name",
            "double(member.value) AS metric_value",
        )
    )


def trial_summary(metrics: DataFrame, warm_up: int = WARM_UP_TRIALS) -> DataFrame:
    """Summarize each workload's metrics across runs, excluding each record's first ``warm_up`` trials."""
    measured_trials = metrics.filter(F.col("trial_no") > warm_up)
    column_renames = {
        name: f"{name}_value" for name in ("mean", "stddev", "min", "max")
    }
    summary = summarize_distribution(
        measured_trials, ["test_name", "metric"], "metric_value", [50]
    )
    return summary.withColumnsRenamed(
        {"n": "n_trials", "p50": "median_value", **column_renames}
    )
