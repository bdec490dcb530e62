import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.learning.graph import power_iteration_clusters
from millrace.linalg import neighbour_means
from millrace.session import create_small_dataframe
from millrace.sources.tables import SCHEMAS
from millrace.storage.scratch import checkpoint


def test_tiled_iteration_matches_normalized_matrix_power(spark):
    rng, n = np.random.default_rng(0), 50
    hub_edges = [(0, vertex) for vertex in range(1, n)]
    pairs = [
        *hub_edges,
        *hub_edges[:5],
        *(
            pair
            for pair in rng.integers(n, size=(60, 2)).tolist()
            if pair[0] != pair[1]
        ),
    ]
    adjacency, edges = np.zeros((n, n)), []
    for pair, weight in zip(pairs, rng.random(len(pairs)).tolist()):
        for src, dst in (pair, pair[::-1]):
            adjacency[dst, src] += weight
            edges.append(((src - 9) << 40, (dst - 9) << 40, weight))

    edges = create_small_dataframe(
        spark, edges, "vertex_id bigint, receiver bigint, weight double"
    )
    initial_values = {
        "line": F.col("vertex_id") / 2**40,
        "wave": F.sin(F.col("vertex_id") / 2**40),
    }
    actual = np.array(
        sorted(
            neighbour_means.neighbour_means(
                edges, initial_values, 3, tile_links=5
            ).collect()
        )
    )
    power = np.linalg.matrix_power(adjacency / adjacency.sum(axis=1, keepdims=True), 3)
    base_ids = np.arange(n) - 9
    assert actual == pytest.approx(
        np.column_stack([base_ids << 40, power @ base_ids, power @ np.sin(base_ids)]),
        rel=1e-12,
    )


def test_iteration_shuffles_values_per_vertex_not_per_edge(spark, monkeypatch):
    checkpoints = []

    def spy_checkpoint(df):
        checkpoints.append(checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(neighbour_means, "checkpoint", spy_checkpoint)
    clique_edges = [
        (a, b, 1.0) for a in range(100) for b in range(a) if a // 50 == b // 50
    ]
    edges = create_small_dataframe(
        spark, [*clique_edges, (0, 50, 0.01)], SCHEMAS["similarity_edges"]
    )
    clusters = dict(
        power_iteration_clusters(edges, k=2, iterations=8, joined_links=1000).collect()
    )
    assert [clusters[vertex] == clusters[0] for vertex in range(100)] == [True] * 50 + [
        False
    ] * 50

    (messages,) = (df for df in checkpoints if df.columns == ["tile", "values"])
    # Each vertex sends six doubles to each of the four groups.
    assert messages.agg(F.sum(F.length("values"))).first()[0] == 100 * 4 * 6 * 8
