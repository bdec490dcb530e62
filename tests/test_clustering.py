from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from millrace.learning.centres import CENTRES_SCHEMA, cluster_cost, with_nearest_centre
from millrace.learning.embeddings import word_vectors
from millrace.learning.graph import power_iteration_clusters
from millrace.learning.topics import fit_topics
from millrace.plans import clustering
from millrace.plans.examples import read_finite_points
from millrace.session import create_small_dataframe
from millrace.sources.tables import SCHEMAS
from tests.support import (
    assert_rows_equal,
    read_finite_examples,
    read_report,
    to_sorted_rows,
    read_table_rows,
    write_tables,
)

TOPIC_JOBS = {"em": clustering.topic_model_em, "online": clustering.topic_model_online}


def read_corpus(data_dir) -> list[tuple[int, list[str]]]:
    lines = read_table_rows(data_dir, "corpus_lines")
    return [
        (row["doc_id"], [word for word in row["line"].split(" ") if word])
        for row in lines
    ]


def pairwise_distances(matrix, centres):
    return np.linalg.norm(matrix[:, None] - centres, axis=2)


def log_density(matrix, mean, covariance):
    variances, axes = np.linalg.eigh(covariance + 1e-6 * np.eye(len(mean)))
    return (
        -(
            (((matrix - mean) @ axes) ** 2 / variances).sum(axis=1)
            + np.log(variances).sum()
        )
        / 2
    )


def get_mixture_params(spark, data_dir):
    entries = (
        clustering.gaussian_mixture(spark, data_dir)
        .toPandas()
        .sort_values(["component_no", "i", "j"])
    )
    weights, means, covariances = (
        entries[name].values.reshape(20, 16, 16) for name in entries.columns[3:]
    )
    weights, means = weights[:, 0, 0], means[:, :, 0]
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert weights @ means == pytest.approx(
        read_finite_examples(data_dir)[1].mean(axis=0), abs=1e-8
    )
    assert (covariances == covariances.transpose(0, 2, 1)).all()
    assert np.linalg.eigvalsh(covariances).min() > -1e-9
    return weights, means, covariances


def test_kmeans_assigns_points_to_nearest_saved_centre(spark, sample_dir, tmp_path):
    points, matrix = read_finite_examples(sample_dir)
    assigned = (
        clustering.kmeans_clusters(spark, sample_dir, str(tmp_path))
        .toPandas()
        .sort_values("point_id")
    )
    distances = pairwise_distances(
        matrix, np.stack(pd.read_parquet(tmp_path / "kmeans_centres").centre)
    )
    assert assigned.cluster_no.tolist() == distances.argmin(axis=1).tolist()
    assert np.allclose(assigned.centre_distance, distances.min(axis=1))

    train_mask = (points.fold == "train").values
    train = pd.DataFrame(matrix[train_mask])
    cluster_means = train.groupby(assigned.cluster_no.values[train_mask]).transform(
        "mean"
    )
    cost = read_report(tmp_path, "kmeans_clusters_quality")["train"][
        "rms_distance"
    ] * np.sqrt(len(train))
    assert cost <= min(
        0.6 * np.linalg.norm(train - train.mean()),
        1.05 * np.linalg.norm(train - cluster_means),
    )


def test_distances_are_correct_when_centres_exceed_broadcast_limit(spark, odd_dir):
    _, matrix = read_finite_examples(odd_dir)
    centres = create_small_dataframe(
        spark, enumerate((matrix[:9] + 0.25).tolist()), CENTRES_SCHEMA
    )
    points = read_finite_points(spark, odd_dir)
    distances = pairwise_distances(matrix, matrix[:9] + 0.25).min(axis=1)
    assigned = with_nearest_centre(
        points, "point_id", centres, block_values=60
    ).orderBy("point_id")
    assert [row.centre_distance for row in assigned.collect()] == pytest.approx(
        distances
    )
    costs = cluster_cost(points, "point_id", centres).collect()
    assert sum(row.n_points * row.rms_distance**2 for row in costs) == pytest.approx(
        distances @ distances
    )


def test_mixture_has_higher_log_likelihood_than_single_gaussian(spark, sample_dir):
    _, matrix = read_finite_examples(sample_dir)
    log_probs = [
        np.log(w) + log_density(matrix, *params)
        for w, *params in zip(*get_mixture_params(spark, sample_dir))
    ]
    baseline = log_density(matrix, matrix.mean(axis=0), np.cov(matrix.T, bias=True))
    assert np.logaddexp.reduce(log_probs).mean() >= baseline.mean() + 5


def test_mixture_and_kmeans_handle_only_two_distinct_points(spark, tmp_path):
    rows = [
        {"point_id": n, "fold": "train", "features": [1.0 + n % 2] * 16}
        for n in range(30)
    ]
    data_dir = write_tables(tmp_path, points=rows)
    get_mixture_params(spark, data_dir)
    assert (
        clustering.kmeans_clusters(spark, data_dir)
        .where("centre_distance < 1e-9")
        .count()
        == 30
    )


@pytest.mark.parametrize("optimizer", TOPIC_JOBS)
def test_topics_fit_documents_better_than_mean_topic(
    spark, sample_dir, tmp_path, optimizer
):
    documents = defaultdict(list)
    for doc_id, words in read_corpus(sample_dir):
        documents[doc_id] += words
    documents = [words for words in documents.values() if words]

    weights = TOPIC_JOBS[optimizer](spark, sample_dir, str(tmp_path)).toPandas()
    weights = weights.pivot(index="word", columns="topic_no", values="weight")
    assert set(weights.index) == set().union(*documents)
    assert weights.sum().values == pytest.approx([1] * 20)
    log_ratios = np.log(weights.div(weights.mean(axis=1), axis=0))
    assert sum(log_ratios.loc[words].sum().max() for words in documents) >= 0.5 * sum(
        map(len, documents)
    )
    mixtures = np.stack(
        pd.read_parquet(tmp_path / f"document_topics_{optimizer}").mixture
    )
    assert mixtures.sum(axis=1) == pytest.approx([1] * len(documents))


@pytest.mark.parametrize("optimizer", TOPIC_JOBS)
def test_topics_cover_full_vocabulary_of_small_corpus(spark, odd_dir, optimizer):
    weights = TOPIC_JOBS[optimizer](spark, odd_dir).toPandas()
    assert set(weights.word) == {
        word for _, words in read_corpus(odd_dir) for word in words
    }
    assert weights.groupby("topic_no").weight.sum().values == pytest.approx([1] * 20)


def test_cooccurring_words_have_similar_vectors(spark, sample_dir):
    sentences = [words for _, words in read_corpus(sample_dir)]
    counts = Counter(word for words in sentences for word in words)
    embeddings = clustering.word_vectors(spark, sample_dir).toPandas()
    assert dict(zip(embeddings.word, embeddings.occurrences)) == {
        w: n for w, n in counts.items() if n >= 5
    }

    vectors = np.stack(embeddings.embedding)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    presence = np.array([embeddings.word.isin(words) for words in sentences], float)
    cooccurs = presence.T @ presence > 0
    similarities = unit_vectors @ unit_vectors.T
    assert vectors.shape[1] == 100
    assert (
        similarities[np.triu(cooccurs, 1)].mean()
        >= similarities[~cooccurs].mean() + 0.05
    )


def test_word_vectors_handle_single_word_vocabulary(spark, tmp_path):
    data_dir = write_tables(tmp_path, corpus_lines=[(1, 1, "a a a a a b")])
    (row,) = clustering.word_vectors(spark, data_dir).collect()
    assert (row.word, row.occurrences) == ("a", 5) and 0 < np.linalg.norm(
        row.embedding
    ) < np.inf


@pytest.fixture
def eleven_words(spark):
    rows = [(n, ["common", f"rare{n % 9}", "usual"]) for n in range(300)]
    return create_small_dataframe(spark, rows, "doc_id bigint, words array<string>")


@pytest.mark.parametrize("optimizer", TOPIC_JOBS)
def test_sharded_topic_model_matches_unsharded(eleven_words, optimizer):
    unsharded, sharded = (
        fit_topics(eleven_words, optimizer, 2, 3, shard_values=size)
        for size in (100, 4)
    )
    assert len(to_sorted_rows(unsharded.word_weights)) == 2 * 11
    assert_rows_equal(sharded.word_weights, to_sorted_rows(unsharded.word_weights))
    first_topic_dfs = [
        model.document_mixtures.selectExpr("doc_id", "mixture[0]")
        for model in (sharded, unsharded)
    ]
    assert_rows_equal(first_topic_dfs[0], to_sorted_rows(first_topic_dfs[1]))


def test_every_document_is_in_a_mini_batch(spark):
    documents = spark.range(3000).selectExpr(
        "id AS doc_id", "array(string(id)) AS words"
    )
    weights = fit_topics(documents, "online", k=1).word_weights.toPandas().weight
    # A word's weight identifies its document's mini-batch. A skipped document would add a 21st distinct weight.
    assert 1 + (np.diff(np.sort(weights)) > 0.001 * weights.min()).sum() == 20


def test_word_vectors_are_distinct_and_independent_of_sharding(eleven_words):
    def fit_vectors(documents, shard_values):
        embeddings = word_vectors(
            documents, "doc_id", size=4, shard_values=shard_values
        )
        return np.array([row.embedding for row in embeddings.orderBy("word").collect()])

    unsharded = fit_vectors(eleven_words, 100)
    sharded = fit_vectors(eleven_words.repartition(13), 20)
    assert len(np.unique(unsharded, axis=0)) == 11
    assert np.allclose(unsharded, sharded, atol=1e-5)


def test_hyperparameters_are_passed_to_models(spark, tmp_path):
    points = [
        {"point_id": n, "fold": "train", "features": [n % 3 * 5.0, n / 100]}
        for n in range(30)
    ]
    data_dir = write_tables(tmp_path, points=points, corpus_lines=[(1, 1, "a b a b c")])
    assert (
        clustering.kmeans_clusters(spark, data_dir, k=3, n_features=2)
        .toPandas()
        .cluster_no.nunique()
        == 3
    )
    vectors = clustering.word_vectors(spark, data_dir, size=7, min_count=2).collect()
    assert {(row.word, len(row.embedding)) for row in vectors} == {("a", 7), ("b", 7)}


def test_graph_clusters_meet_modularity_threshold(spark, sample_dir):
    edges = pd.DataFrame(read_table_rows(sample_dir, "similarity_edges"))
    edges = edges.dropna().query("src != dst and weight > 0")
    clusters = dict(clustering.power_iteration_clusters(spark, sample_dir).collect())
    assert set(clusters) == {*edges.src, *edges.dst} and set(clusters.values()) <= set(
        range(40)
    )

    weights = edges.weight / edges.weight.sum()
    endpoint_clusters = [edges[col].map(clusters) for col in ("src", "dst")]
    degrees = (
        sum(np.bincount(cluster_ids, weights, 40) for cluster_ids in endpoint_clusters)
        / 2
    )
    assert (
        weights[endpoint_clusters[0] == endpoint_clusters[1]].sum() - degrees @ degrees
        >= 0.3
    )


def test_splitting_high_degree_vertices_preserves_clusters(spark):
    cliques = [(a, b, 1.0) for a in range(16) for b in range(a) if a // 8 == b // 8]
    edges = create_small_dataframe(
        spark, [*cliques, (0, 8, 0.01)], SCHEMAS["similarity_edges"]
    )
    clusters = dict(
        power_iteration_clusters(edges, k=2, iterations=6, slice_links=3).collect()
    )
    assert [clusters[vertex] == clusters[0] for vertex in range(16)] == [True] * 8 + [
        False
    ] * 8


def test_graph_clusters_ignore_self_loops_and_invalid_edges(spark, odd_dir):
    clusters = dict(clustering.power_iteration_clusters(spark, odd_dir).collect())
    assert set(clusters) == {1, 2, -1, 2**40}
