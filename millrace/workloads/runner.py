"""Run a workload by name and report its options and trial results as JSON."""

import json
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import SparkSession

from millrace.operators.partitioning import shuffle_width
from millrace.options import require_choice
from millrace.workloads import analyses, keyvalue, models, streams
from millrace.workloads.base import Workload

WORKLOADS: dict[str, type[Workload]] = {
    "aggregate-by-key": keyvalue.SumByKey,
    "aggregate-by-key-int": keyvalue.SumByIntegerKey,
    "aggregate-by-key-naive": keyvalue.GroupThenSum,
    "sort-by-key": keyvalue.SortByKey,
    "sort-by-key-int": keyvalue.SortByIntegerKey,
    "count": keyvalue.CountPairs,
    "count-with-filter": keyvalue.CountOdd,
    "broadcast-lookup": keyvalue.BroadcastLookup,
    "state-by-key": streams.RunningSum,
    "group-by-key-and-window": streams.WindowGroup,
    "reduce-by-key-and-window": streams.WindowConcat,
    "hdfs-recovery": streams.FileRecovery,
    "glm-regression": models.Regression,
    "glm-classification": models.Classification,
    "naive-bayes": models.NaiveBayesClassification,
    "decision-tree": models.TreeWorkload,
    "als": models.MatrixFactorization,
    "kmeans": models.KMeansClustering,
    "gmm": analyses.GaussianMixtureClustering,
    "lda": analyses.TopicModel,
    "pic": analyses.PowerIterationClustering,
    "word2vec": analyses.WordVectors,
    "fp-growth": analyses.FrequentItemsets,
    "prefix-span": analyses.FrequentSequences,
    "summary-statistics": analyses.ColumnSummary,
    "pearson": analyses.PearsonCorrelation,
    "spearman": analyses.SpearmanCorrelation,
    "chi-sq-feature": analyses.FeatureIndependence,
    "chi-sq-gof": analyses.GoodnessOfFit,
    "chi-sq-mat": analyses.TableIndependence,
    "svd": analyses.SVD,
    "pca": analyses.PCA,
    "block-matrix-mult": analyses.BlockMatrixMultiply,
}


def run_workload(
    spark: SparkSession, name: str, options: Mapping[str, object] | None = None
) -> str:
    """Validate the options, run all trials, and return one line of JSON.

    ``trial_metrics`` parses this line from a run's ``trials.txt``, where it must be prefixed with
    'results: '.
    """
    require_choice("workload", name, WORKLOADS)
    workload = WORKLOADS[name].from_options(options or {})
    with shuffle_width(spark, workload.reduce_tasks) as reduce_tasks:
        results = workload.run(spark)
    resolved_options = {**asdict(workload), "reduce_tasks": reduce_tasks}
    return json.dumps(
        {
            "testName": name,
            "options": {
                option.replace("_", "-"): str(value)
                for option, value in resolved_options.items()
            },
            "sparkVersion": spark.version,
            "results": results,
        }
    )
