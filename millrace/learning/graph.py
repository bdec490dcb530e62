"""Power iteration clustering of a weighted similarity graph (Lin and Cohen, ICML 2010).

Each vertex starts with a random embedding that is repeatedly replaced by the weighted mean of its
neighbours' embeddings. These converge much faster within a community than between communities, and
are then clustered with k-means. MLlib uses a one-dimensional embedding, so unrelated communities
can overlap; using several dimensions separates them without extra passes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.draws import Draws
from millrace.functions.numeric import is_finite
from millrace.learning.centres import fit_kmeans, with_nearest_centre
from millrace.linalg.neighbour_means import neighbour_means
from millrace.operators.caching import materialized
from millrace.operators.joins import size_aware_lookup_join
from millrace.operators.partitioning import get_parallelism, salt
from millrace.options import require_positive
from millrace.session import create_small_dataframe
from millrace.storage.scratch import checkpoint

SLICE_LINKS = 50_000
# Use a row-level join for up to this many links. Above that, packing them into tiles first is faster.
MAX_JOIN_LINKS = 500_000
_VALUE_COLUMNS = [f"value_{i}" for i in range(6)]
_STEPS_PER_CHECKPOINT = 5


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return both directions of each edge with a finite positive weight, excluding self-loops."""
    weight = F.col("weight")
    valid_edges = edges.filter(
        (F.col("src") != F.col("dst")) & (weight > 0) & is_finite(weight)
    )
    return valid_edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (vertex_id, receiver)", "weight"
    )


def _run_power_iteration(
    links: DataFrame,
    initial_values: dict[str, Column],
    iterations: int,
    slice_links: int,
) -> DataFrame:
    """Run power iteration, partitioning and sorting the links once so that only vertex values are shuffled.

    To limit skew, the links of high-degree vertices are salted into slices, with the vertex's values replicated to each.
    """
    n_slices = F.ceil(F.count("*") / slice_links).alias("n_slices")
    vertices = checkpoint(
        links.groupBy("vertex_id").agg(n_slices).withColumns(initial_values)
    )

    skewed_vertices = vertices.filter("n_slices > 1").select("vertex_id", "n_slices")
    join_keys = ["vertex_id"]
    if not skewed_vertices.isEmpty():
        join_keys.append("slice")
        slice_id = F.pmod(salt("receiver"), F.coalesce("n_slices", F.lit(1))).alias(
            "slice"
        )
        links = size_aware_lookup_join(
            links, skewed_vertices, ["vertex_id"], "left"
        ).select(*links.columns, slice_id)

    sender_exprs = [
        "vertex_id",
        "explode(sequence(0, n_slices - 1)) AS slice",
        *_VALUE_COLUMNS,
    ]
    receiver = F.col("receiver").alias("vertex_id")
    weighted_means = [
        F.expr(f"sum(weight * {name}) / sum(weight) AS {name}")
        for name in _VALUE_COLUMNS
    ]
    # Match the session's parallelism so each step's aggregation is co-partitioned with the links for the next join.
    partitioned_links = links.repartition(
        get_parallelism(links.sparkSession), *join_keys
    ).sortWithinPartitions(*join_keys)
    with materialized(partitioned_links):
        for step in range(1, iterations + 1):
            messages = partitioned_links.join(
                vertices.selectExpr(*sender_exprs).hint("merge"), join_keys
            )
            vertices = messages.groupBy(receiver).agg(n_slices, *weighted_means)
            if step % _STEPS_PER_CHECKPOINT == 0 or step == iterations:
                vertices = checkpoint(vertices)
    return vertices


def _unit_vector_from(origin: list[float]) -> Column:
    """Return the unit vector from ``origin`` to a vertex's values, so the degree of convergence has no effect."""
    offsets = [F.col(name) - value for name, value in zip(_VALUE_COLUMNS, origin)]
    norm = F.greatest(F.sqrt(sum(offset * offset for offset in offsets)), F.lit(1e-300))
    return F.array(*(offset / norm for offset in offsets))


def power_iteration_clusters(
    edges: DataFrame,
    k: int = 40,
    iterations: int = 20,
    seed: int = 5,
    slice_links: int = SLICE_LINKS,
    joined_links: int = MAX_JOIN_LINKS,
) -> DataFrame:
    """Return ``(vertex_id, cluster_no)`` for both endpoints of every valid ``(src, dst, weight)`` edge.

    Edges are treated as undirected, and the weights of duplicate edges are summed.
    """
    require_positive(k=k, iterations=iterations)
    links = _symmetrize_edges(edges)
    initial_values = {
        name: F.expr(Draws(seed).uniform(name, "vertex_id")) for name in _VALUE_COLUMNS
    }
    if links.count() <= joined_links:
        vertices = _run_power_iteration(links, initial_values, iterations, slice_links)
    else:
        vertices = neighbour_means(links, initial_values, iterations)
    medians = list(
        vertices.agg(
            *(F.percentile_approx(name, 0.5, 1000) for name in _VALUE_COLUMNS)
        ).first()
    )
    if medians[0] is None:
        return create_small_dataframe(
            edges.sparkSession, [], "vertex_id bigint, cluster_no int"
        )
    points = vertices.select("vertex_id", _unit_vector_from(medians).alias("features"))
    centres = fit_kmeans(points, k, seed=seed)
    return with_nearest_centre(points, "vertex_id", centres).select(
        "vertex_id", "cluster_no"
    )
