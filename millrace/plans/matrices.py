"""Jobs that decompose and multiply matrices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import array_sql, is_finite, is_finite_vector
from millrace.linalg import products
from millrace.linalg.decomposition import principal_axes, project, singular_axes
from millrace.plans.examples import N_FEATURES, read_finite_points
from millrace.session import create_small_dataframe
from millrace.sources.tables import read_table
from millrace.storage.scratch import checkpoint
from millrace.storage.warehouse import Warehouse

EMBEDDING_WIDTH = 64
TILE_SIZE = 16


def truncated_svd(
    spark: SparkSession, data_dir: str, k: int = 10, n_features: int = N_FEATURES
) -> DataFrame:
    """Compute the feature matrix's top-k singular values 's' and singular vectors 'u' and 'v'."""
    schema = "factor string, component_no int, row_id bigint, entry double"
    points = read_finite_points(spark, data_dir, n_features)
    svd = singular_axes(points, "features", k)
    if svd is None:
        return create_small_dataframe(spark, [], schema)

    singular_values = [
        ("s", component_no, 0, value)
        for component_no, value in enumerate(svd.values, 1)
    ]
    right_vectors = [
        ("v", component_no, feature_no, entry)
        for component_no, vector in enumerate(svd.vectors, 1)
        for feature_no, entry in enumerate(vector, 1)
    ]
    left_vectors = (
        project(points, "features", svd.vectors / svd.values[:, None], "u")
        .select("point_id", F.posexplode("u"))
        .selectExpr("'u'", "pos + 1", "point_id", "col")
    )
    return create_small_dataframe(spark, singular_values + right_vectors, schema).union(
        left_vectors
    )


def pca_projection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 50,
    width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Save the embeddings' top-k principal components, and project every valid embedding onto them."""
    embeddings = read_table(spark, data_dir, "embeddings")
    embeddings = embeddings.filter(is_finite_vector(F.col("embedding"), width))
    pca = principal_axes(embeddings, "embedding", k)
    components = zip(range(1, k + 1), pca.values, pca.vectors.tolist()) if pca else ()
    schema = "component_no int, explained_share double, component array<double>"
    Warehouse(spark, output_dir).replace(
        "principal_components",
        create_small_dataframe(spark, components, schema).coalesce(1),
    )
    if pca is None:
        return create_small_dataframe(
            spark,
            [],
            "vec_id bigint, component_no int, projection double, explained_share double",
        )
    return (
        project(embeddings, "embedding", pca.vectors, "projections")
        .select("vec_id", F.posexplode("projections").alias("position", "projection"))
        .selectExpr(
            "vec_id",
            "position + 1 AS component_no",
            "projection",
            f"{array_sql(pca.values)}[position] AS explained_share",
        )
    )


def block_matrix_product(
    spark: SparkSession, data_dir: str, tile: int = TILE_SIZE
) -> DataFrame:
    """Multiply the block matrices 'a' and 'b', returning one row per entry of each result block."""
    blocks = products.filter_valid_blocks(
        read_table(spark, data_dir, "matrix_blocks"), tile
    )
    left, right = (blocks.filter(F.col("matrix_name") == name) for name in "ab")
    return products.tile_entries(products.multiply_blocks(left, right, tile), tile)


def sparse_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Square the directed graph's weighted adjacency matrix to compute two-hop similarities."""
    matrix = checkpoint(
        read_table(spark, data_dir, "similarity_edges")
        .filter(F.isnotnull("src") & F.isnotnull("dst") & is_finite(F.col("weight")))
        .groupBy(F.col("src").alias("i"), F.col("dst").alias("j"))
        .agg(F.sum("weight").alias("entry"))
    )
    return products.multiply_entries(matrix, matrix)
