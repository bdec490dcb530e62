"""Connected components by alternating large-star and small-star operations (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.storage.scratch import stored


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a parent has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    has_extra_edges = F.expr("bool_or(is_child) AND count(*) > 1").alias("unsettled")
    return endpoints.groupBy("node").agg(has_extra_edges).filter("unsettled").isEmpty()


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours (large-star), then its smaller ones (small-star), to its smallest."""
    minima = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("least"))
        .withColumnRenamed("node", "parent")
    )
    edges = lookup_join(edges, minima, ["parent"], "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )
    minima = edges.groupBy("node").agg(F.min("parent").alias("least"))
    rewired_edges = (
        lookup_join(edges, minima, ["node"])
        .filter("parent != least")
        .select("parent", "least")
    )
    return minima.union(rewired_edges).toDF("node", "parent").distinct()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge list.

    A component's id is its smallest node, which is omitted from the output. Each iteration is a few
    aggregations and joins, so no task holds a whole component or adjacency list in memory.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    edges = stored(edges.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = stored(_contract_edges(edges))
    return edges.withColumnRenamed("parent", "component")
