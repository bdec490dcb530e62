"""K-means training and nearest-centre assignment. Points have an array column ``features``."""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import dot
from millrace.learning.metrics import root_mean_square
from millrace.linalg.batches import as_matrix
from millrace.linalg.top_products import BLOCK_VALUES, top_dot_products
from millrace.operators.caching import materialized
from millrace.operators.joins import lookup_join
from millrace.operators.partitioning import repartition_small_scan
from millrace.session import create_small_dataframe

CENTRES_SCHEMA = "cluster_no int, centre array<double>"
_MAX_DISTANCES = 1 << 20


def fit_kmeans(
    train: DataFrame, k: int = 20, max_iterations: int = 20, seed: int = 5
) -> DataFrame:
    """Fit Euclidean k-means and return up to ``k`` rows of ``(cluster_no, centre)``, or no rows for empty input."""
    vectors = repartition_small_scan(train.select("features")).select(
        array_to_vector("features").alias("features")
    )
    with materialized(vectors) as cached_vectors:
        # The block solver fails if there are fewer distinct points than centres.
        estimator = KMeans(k=k, maxIter=max_iterations, seed=seed, solver="row")
        centres = (
            estimator.fit(vectors).clusterCenters() if cached_vectors.n_rows else []
        )
    return create_small_dataframe(
        train.sparkSession,
        enumerate(centre.tolist() for centre in centres),
        CENTRES_SCHEMA,
    )


def _assign_nearest_broadcast(points: DataFrame, centres: pa.Table) -> DataFrame:
    broadcast_centres = points.sparkSession.sparkContext.broadcast(centres)

    @F.arrow_udf("cluster_no int, centre_distance double")
    def find_nearest_centre(features: pa.Array) -> pa.Array:
        centre_matrix = as_matrix(broadcast_centres.value["centre"])
        vectors = as_matrix(features)
        # Shift the origin to the median of the centres to avoid precision loss from a large common offset.
        origin = np.median(centre_matrix, axis=0)
        shifted_centres = centre_matrix - origin
        half_sq_norms = (shifted_centres * shifted_centres).sum(axis=1) / 2
        chunks = np.array_split(
            vectors - origin, 1 + len(vectors) * len(centre_matrix) // _MAX_DISTANCES
        )
        nearest = np.concatenate(
            [
                (chunk @ shifted_centres.T - half_sq_norms).argmax(axis=1)
                for chunk in chunks
            ]
        )
        return pa.StructArray.from_arrays(
            [
                broadcast_centres.value["cluster_no"].to_numpy()[nearest],
                np.linalg.norm(vectors - centre_matrix[nearest], axis=1),
            ],
            ["cluster_no", "centre_distance"],
        )

    return points.withColumn("nearest", find_nearest_centre("features")).select(
        *points.columns, "nearest.*"
    )


def _assign_nearest_blocked(
    points: DataFrame, id_column: str, centres: DataFrame, width: int, block_values: int
) -> DataFrame:
    """Assign each point x to its nearest centre c by maximizing x.c - c.c / 2."""
    half_sq_norm = dot("centre", "centre", width) / 2
    assignments = top_dot_products(
        points.select(id_column, F.array_append("features", 1.0)).toDF("id", "vector"),
        centres.select(
            F.col("cluster_no").cast("bigint"), F.array_append("centre", -half_sq_norm)
        ).toDF("id", "vector"),
        1,
        block_values,
    ).selectExpr(f"query_id AS {id_column}", "int(match_id) AS cluster_no")
    return (
        lookup_join(points.join(assignments, id_column), centres, ["cluster_no"])
        .withColumn("gap", F.zip_with("features", "centre", lambda x, c: x - c))
        .select(
            *points.columns,
            "cluster_no",
            F.sqrt(dot("gap", "gap", width)).alias("centre_distance"),
        )
    )


def with_nearest_centre(
    points: DataFrame,
    id_column: str,
    centres: DataFrame,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Add each point's ``cluster_no`` and ``centre_distance``. Return no rows if ``centres`` is empty.

    The centres are broadcast if they total at most ``block_values`` values, and searched in blocks otherwise.
    """
    n_centres, width = centres.agg(F.count("*"), F.max(F.size("centre"))).first()
    if not n_centres:
        return points.limit(0).withColumns(
            {"cluster_no": F.lit(0), "centre_distance": F.lit(0.0)}
        )
    if n_centres * width <= block_values:
        return _assign_nearest_broadcast(points, centres.toArrow())
    return _assign_nearest_blocked(points, id_column, centres, width, block_values)


def cluster_cost(points: DataFrame, id_column: str, centres: DataFrame) -> DataFrame:
    """Compute the root mean squared distance from points to their nearest centres for each fold."""
    return (
        with_nearest_centre(points, id_column, centres)
        .groupBy("fold")
        .agg(
            F.count("*").alias("n_points"),
            root_mean_square(F.col("centre_distance")).alias("rms_distance"),
        )
    )
