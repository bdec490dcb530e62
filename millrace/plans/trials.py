"""Benchmark trials on synthetic data sized to match the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from millrace.session import create_small_dataframe
from millrace.sources.tables import read_table
from millrace.workloads.runner import run_workload

_STREAM_BATCHES = 3


def _build_sample_workloads(
    spark: SparkSession, data_dir: str
) -> dict[str, dict[str, int]]:
    n_records, n_points = (
        read_table(spark, data_dir, name).count() for name in ("kv_records", "points")
    )
    return {
        "aggregate-by-key": {"num-records": max(n_records, 1), "num-trials": 3},
        "state-by-key": {
            "records-per-sec": max(n_records // _STREAM_BATCHES, 1),
            "batch-seconds": 1,
            "num-batches": _STREAM_BATCHES,
            "warm-up-batches": 1,
        },
        "glm-regression": {"num-examples": max(n_points, 100), "num-trials": 2},
    }


def run_workload_trials(
    spark: SparkSession,
    data_dir: str,
    workloads: Mapping[str, Mapping[str, object]] | None = None,
) -> DataFrame:
    """Run benchmark trials and return one JSON record of options and metrics per workload.

    ``workloads`` maps names to options. It defaults to a key-value, a streaming and an ML
    workload, sized from the ``kv_records`` and ``points`` row counts.
    """
    selected_workloads = workloads or _build_sample_workloads(spark, data_dir)
    records = [
        (name, run_workload(spark, name, options))
        for name, options in selected_workloads.items()
    ]
    return create_small_dataframe(spark, records, "test_name string, record string")
