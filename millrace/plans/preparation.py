"""Jobs that load, profile and split examples before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.learning import labels, ratings
from millrace.plans.examples import LABEL_CLASSES
from millrace.sources.sparse_text import parse_labeled_lines, parse_sparse_examples
from millrace.sources.tables import read_table
from millrace.storage.scratch import checkpoint
from millrace.storage.warehouse import Warehouse


def load_sparse_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the sparse train and test files as one row per value, and report the rejected line count."""
    examples = parse_sparse_examples(read_table(spark, data_dir, "import_lines"))
    metrics = {"width": examples.width, "rejected_lines": examples.n_rejected}
    Warehouse(spark, output_dir).report("load_sparse_points", metrics)
    return examples.rows.withColumn(
        "pair", F.explode_outer(F.arrays_zip("indices", "values"))
    ).select(
        "file_path",
        "line_no",
        F.col("pair.indices").alias("feature_no"),
        "fold",
        "label_value",
        F.lit(examples.width).alias("width"),
        F.col("pair.values").alias("feature_value"),
    )


def label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three label columns and infer whether each is a classification or regression target."""
    return labels.label_profile(
        read_table(spark, data_dir, "points"), list(LABEL_CLASSES)
    )


def class_distribution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the labels in the sparse files, write the relabeled lines, and return per-class counts."""
    examples = parse_labeled_lines(read_table(spark, data_dir, "import_lines")).dropna(
        subset="label_value"
    )
    classes = labels.class_distribution(examples, "label_value")
    relabeled = labels.index_labels(examples, classes, "label_value").withColumn(
        "line",
        F.regexp_replace(
            "line", F.lit(r"\A *[^ ]+"), F.col("class_index").cast("string")
        ),
    )
    Warehouse(spark, output_dir).replace(
        "relabeled_examples", relabeled, partition_by=["fold"]
    )
    return classes


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_fraction: float = 0.2,
    seed: int = 5,
) -> DataFrame:
    """Apply a seeded random train/test split to the points and write them partitioned by fold."""
    fold = labels.random_fold(["point_id"], test_fraction, seed)
    points = (
        read_table(spark, data_dir, "points")
        .drop("fold")
        .withColumn("assigned_fold", fold)
    )
    split_points = Warehouse(spark, output_dir).replace(
        "split_points", points, ["assigned_fold"]
    )
    return split_points.select("point_id", "assigned_fold")


def prune_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove leaked pairs from the train fold, then cold-start rows from the test fold."""
    valid_ratings = ratings.filter_valid_ratings(
        read_table(spark, data_dir, "ratings"), "rating"
    )
    pruned = ratings.drop_cold_starts(
        checkpoint(ratings.drop_leaked_pairs(valid_ratings))
    )
    return pruned.select(*valid_ratings.columns)
