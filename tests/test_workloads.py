import json
from dataclasses import fields

import pytest

from millrace.plans.logs import trial_metrics
from millrace.plans.trials import run_workload_trials
from millrace.workloads.runner import WORKLOADS, run_workload
from tests.support import to_line_rows, run_side_by_side, write_tables

SMALL_OPTIONS = {
    **dict.fromkeys(
        ("num_records", "num_examples", "num_rows", "num_ratings", "records_per_sec"),
        400,
    ),
    **dict.fromkeys(
        ("num_baskets", "num_sequences", "num_sentences", "records_per_file"), 400
    ),
    **dict.fromkeys(
        ("num_users", "num_products", "num_documents", "num_vocab", "num_words"), 20
    ),
    **dict.fromkeys(("num_features", "num_cols", "m", "k", "n"), 6),
    **dict.fromkeys(
        ("num_iterations", "num_centers", "num_trees", "num_deliveries", "num_batches"),
        2,
    ),
    "num_trials": 1,
    "num_partitions": 2,
    "warm_up_batches": 1,
    "block_size": 4,
}


def results_of(name, spark, **options) -> list[dict]:
    defaults = {
        field.name: SMALL_OPTIONS[field.name]
        for field in fields(WORKLOADS[name])
        if field.name in SMALL_OPTIONS
    }
    return json.loads(run_workload(spark, name, {**defaults, **options}))["results"]


@pytest.mark.parametrize("name", WORKLOADS)
def test_workload_runs_and_reports_metrics(spark, name):
    (metrics,) = run_side_by_side(results_of, tuple(WORKLOADS), spark)[name].result()
    assert metrics and all(value >= 0 for value in metrics.values())
    assert metrics.get("wordsSent") == metrics.get("wordsCounted")


@pytest.mark.parametrize(
    "options",
    [
        {"loss": "hinge"},
        {"optimizer": "l-bfgs"},
        {"optimizer": "auto", "reg_type": "elastic-net"},
    ],
)
def test_classifiers_exceed_accuracy_threshold_on_synthetic_data(spark, options):
    (metrics,) = results_of("glm-classification", spark, **options)
    assert metrics["testMetric"] > 75


def test_key_value_pairs_can_be_persisted_to_files(spark, tmp_path):
    options = {
        "persistent-type": "hdfs",
        "storage-location": tmp_path,
        "num_trials": "2",
    }
    assert len(results_of("sort-by-key-int", spark, reduce_tasks=3, **options)) == 2
    assert len(list(tmp_path.rglob("part-*.deflate"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_result_records_can_be_parsed_as_trial_metrics(spark, odd_dir, tmp_path):
    lines = [
        f"results: {row.record}"
        for row in run_workload_trials(spark, odd_dir).collect()
    ]
    metrics = trial_metrics(
        spark,
        write_tables(tmp_path, cluster_logs=to_line_rows({"r/trials.txt": lines})),
    )
    assert {
        ("aggregate-by-key", "time"),
        ("state-by-key", "p99"),
        ("glm-regression", "testMetric"),
    } <= {(row.test_name, row.metric) for row in metrics.collect()}


@pytest.mark.parametrize(
    ("name", "options", "message"),
    [
        ("juggle", {}, "unknown workload"),
        ("count", {"colour": "red"}, "unknown option"),
        ("count", {"num-records": "many"}, "of type int"),
        ("count", {"num-trials": 0}, "must be positive"),
        ("count", {"persistent-type": "tape"}, "unknown persistent_type"),
        ("state-by-key", {"num-batches": 10}, "no batch is left"),
        (
            "glm-classification",
            {"loss": "hinge", "reg-type": "elastic-net"},
            "elastic-net",
        ),
        ("decision-tree", {"label-type": 1}, "at least 2"),
    ],
)
def test_invalid_options_are_rejected(spark, name, options, message):
    with pytest.raises(ValueError, match=message):
        run_workload(spark, name, options)
