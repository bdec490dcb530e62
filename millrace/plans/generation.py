"""Jobs that generate synthetic datasets sized to match the corresponding input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.generators import lists, matrices, pairs, points
from millrace.generators.tree_points import tree_points
from millrace.operators.joins import union_all
from millrace.sources.tables import read_table
from millrace.storage.warehouse import Warehouse

# Number of users and products per 100 generated ratings.
_USERS_PER_HUNDRED = 12
_PRODUCTS_PER_HUNDRED = 10


def _count_table_rows(spark: SparkSession, data_dir: str, table: str) -> int:
    return read_table(spark, data_dir, table).count()


def generate_vectors(spark: SparkSession, data_dir: str, seed: int = 5) -> DataFrame:
    """Generate two tall random matrices, one normally and one uniformly distributed."""
    n_rows = _count_table_rows(spark, data_dir, "points")
    return union_all(
        points.vectors(spark, n_rows, kind=kind, seed=seed).select(
            F.lit(kind).alias("kind"), "*"
        )
        for kind in points.VECTOR_KINDS
    )


def generate_linear_points(
    spark: SparkSession, data_dir: str, seed: int = 5
) -> DataFrame:
    """Generate regression examples from a random linear model with noise."""
    return points.linear_points(
        spark, _count_table_rows(spark, data_dir, "points"), seed=seed
    )


def generate_class_points(
    spark: SparkSession, data_dir: str, seed: int = 5
) -> DataFrame:
    """Generate binary classification datasets with shifted, non-negative and categorical features."""
    n_rows = _count_table_rows(spark, data_dir, "points")
    negative_class_fractions = {"shifted": 0.3, "absolute": 0.3, "categorical": 0.5}
    return union_all(
        points.class_points(
            spark, n_rows, kind=kind, zero_share=fraction, seed=seed
        ).select(F.lit(kind).alias("kind"), "*")
        for kind, fraction in negative_class_fractions.items()
    )


def generate_binary_points(
    spark: SparkSession, data_dir: str, seed: int = 5
) -> DataFrame:
    """Generate examples whose label and features are independent Bernoulli samples."""
    return points.binary_points(
        spark, _count_table_rows(spark, data_dir, "points"), seed=seed
    )


def generate_tree_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 5
) -> DataFrame:
    """Generate examples labeled by a random decision tree, and save the tree and feature arities."""
    generated = tree_points(
        spark, _count_table_rows(spark, data_dir, "points"), seed=seed
    )
    Warehouse(spark, output_dir).report(
        "labeling_tree",
        {
            "arities": generated.arities,
            "splits": [split._asdict() for split in generated.splits],
            "leaf_labels": generated.leaf_labels,
        },
    )
    return generated.points.withColumnRenamed("label", "binary_label")


def generate_cluster_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 5
) -> DataFrame:
    """Generate points around random centroids, and save the centroids and cluster weights."""
    generated = points.cluster_points(
        spark, _count_table_rows(spark, data_dir, "points"), seed=seed
    )
    model = {"centres": generated.centres.tolist(), "shares": generated.shares.tolist()}
    Warehouse(spark, output_dir).report("planted_centres", model)
    return generated.points


def generate_mixture_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 5
) -> DataFrame:
    """Generate points from a Gaussian mixture, and save each component's mean and covariance factor."""
    generated = points.mixture_points(
        spark, _count_table_rows(spark, data_dir, "points"), seed=seed
    )
    model = {"means": generated.means.tolist(), "matrices": generated.factors.tolist()}
    Warehouse(spark, output_dir).report("planted_components", model)
    return generated.points


def generate_pairs(spark: SparkSession, data_dir: str, seed: int = 5) -> DataFrame:
    """Generate uniformly distributed key-value pairs as integers, padded strings and hashes."""
    return pairs.key_value_pairs(
        spark, _count_table_rows(spark, data_dir, "kv_records"), seed=seed
    )


def generate_ratings(
    spark: SparkSession, data_dir: str, implicit: bool = False, seed: int = 5
) -> DataFrame:
    """Generate train and test ratings with no leaked user-product pairs and no cold starts."""
    n_rows = _count_table_rows(spark, data_dir, "ratings")
    n_users, n_products = (
        (n_rows * n + 99) // 100 for n in (_USERS_PER_HUNDRED, _PRODUCTS_PER_HUNDRED)
    )
    return pairs.ratings(spark, n_rows, n_users, n_products, implicit, seed)


def generate_block_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_cols: int = 1500,
    seed: int = 5,
) -> DataFrame:
    """Write a random matrix as dense blocks, and return each block's mean and mean square."""
    blocks = matrices.block_matrix(
        spark, _count_table_rows(spark, data_dir, "matrix_blocks"), n_cols, seed=seed
    )
    return Warehouse(spark, output_dir).replace("random_matrix", blocks).drop("cells")


def generate_ring_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a ring-shaped similarity graph of degree 20."""
    return matrices.ring_graph(spark, _count_table_rows(spark, data_dir, "points"))


def generate_term_counts(
    spark: SparkSession, data_dir: str, seed: int = 5
) -> DataFrame:
    """Generate bag-of-words documents with 100 uniformly sampled terms each."""
    n_documents = (
        read_table(spark, data_dir, "corpus_lines").select("doc_id").distinct().count()
    )
    return lists.term_counts(spark, n_documents, seed=seed)


def generate_sentences(spark: SparkSession, data_dir: str, seed: int = 5) -> DataFrame:
    """Generate sentences in which adjacent words have numerically close IDs."""
    return lists.sentences(
        spark, _count_table_rows(spark, data_dir, "corpus_lines"), seed=seed
    )


def generate_baskets(spark: SparkSession, data_dir: str, seed: int = 5) -> DataFrame:
    """Generate shopping baskets with skewed item popularity."""
    return lists.baskets(
        spark, _count_table_rows(spark, data_dir, "baskets"), seed=seed
    )


def generate_sequences(spark: SparkSession, data_dir: str, seed: int = 5) -> DataFrame:
    """Generate sequences of itemsets with skewed item popularity."""
    return lists.sequences(
        spark, _count_table_rows(spark, data_dir, "baskets"), seed=seed
    )
