"""Unsupervised learning jobs: clustering, mixture models, topic models and word embeddings."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parsing import words
from millrace.learning import embeddings, graph, metrics
from millrace.learning.centres import fit_kmeans, with_nearest_centre
from millrace.learning.labels import train_fold
from millrace.learning.mixture import fit_gaussian_mixture
from millrace.learning.topics import fit_topics
from millrace.operators.partitioning import repartition_small_scan
from millrace.plans.examples import N_FEATURES, read_finite_points
from millrace.session import create_small_dataframe
from millrace.sources.tables import read_table
from millrace.storage.warehouse import Warehouse


def kmeans_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 20,
    max_iterations: int = 20,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Fit k-means on the train fold, write the centres, and assign every point to its nearest centre."""
    warehouse = Warehouse(spark, output_dir)
    points = read_finite_points(spark, data_dir, n_features)
    centres = fit_kmeans(train_fold(points), k, max_iterations)
    warehouse.replace("kmeans_centres", centres.coalesce(1))
    assignments = with_nearest_centre(points, "point_id", centres)
    saved_df = warehouse.replace(
        "kmeans_clusters",
        assignments.select("point_id", "fold", "cluster_no", "centre_distance"),
    )
    metrics_df = metrics.compute_fold_metrics(
        saved_df, rms_distance=metrics.root_mean_square(F.col("centre_distance"))
    )
    warehouse.report("kmeans_clusters_quality", metrics_df)
    return saved_df


def gaussian_mixture(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    max_iterations: int = 20,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Fit a full-covariance Gaussian mixture to all points and return one row per component and feature pair."""
    mixture = fit_gaussian_mixture(
        read_finite_points(spark, data_dir, n_features), "point_id", k, max_iterations
    )
    covariance_entries = np.ndenumerate(mixture.covariances) if mixture else ()
    return create_small_dataframe(
        spark,
        (
            (c, i + 1, j + 1, mixture.weights[c], mixture.means[c, i], v)
            for (c, i, j), v in covariance_entries
        ),
        "component_no int, i int, j int, weight double, mean_value double, covariance double",
    )


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "corpus_lines")
    ).withColumn("words", words(F.col("line")))


def _train_topic_model(
    warehouse: Warehouse, data_dir: str, optimizer: str, k: int, iterations: int
) -> DataFrame:
    topic_model = fit_topics(
        _read_corpus(warehouse.spark, data_dir), optimizer, k, iterations
    )
    if topic_model is None:
        return create_small_dataframe(
            warehouse.spark, [], "topic_no int, word string, weight double"
        )
    warehouse.replace(f"document_topics_{optimizer}", topic_model.document_mixtures)
    return topic_model.word_weights


def topic_model_em(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 20,
    iterations: int = 20,
) -> DataFrame:
    """Fit a topic model with full-batch EM and write each document's topic distribution."""
    return _train_topic_model(
        Warehouse(spark, output_dir), data_dir, "em", k, iterations
    )


def topic_model_online(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 20,
    iterations: int = 20,
) -> DataFrame:
    """Fit a topic model on random mini-batches and write each document's topic distribution."""
    return _train_topic_model(
        Warehouse(spark, output_dir), data_dir, "online", k, iterations
    )


def word_vectors(
    spark: SparkSession,
    data_dir: str,
    size: int = 100,
    min_count: int = 5,
    window: int = 5,
    passes: int = 3,
) -> DataFrame:
    """Train embeddings from context windows for words that occur at least ``min_count`` times."""
    return embeddings.word_vectors(
        _read_corpus(spark, data_dir), "line_id", size, min_count, window, passes
    )


def power_iteration_clusters(
    spark: SparkSession, data_dir: str, k: int = 40
) -> DataFrame:
    """Cluster the vertices of the similarity graph using power iteration clustering."""
    return graph.power_iteration_clusters(
        read_table(spark, data_dir, "similarity_edges"), k
    )
