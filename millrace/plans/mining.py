"""Jobs that profile shopping baskets and mine them for frequent patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.mining import itemsets, sequences
from millrace.sources.tables import read_table


def _read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    baskets = read_table(spark, data_dir, "baskets")
    return baskets.withColumn("items", itemsets.to_itemset(F.col("item_codes")))


def _read_shopper_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_baskets(spark, data_dir)
        .withColumnRenamed("shopper_id", "owner")
        .filter(F.isnotnull("owner"))
    )


def basket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basket count, total item count and mean size of non-empty baskets."""
    return itemsets.basket_profile(_read_baskets(spark, data_dir))


def sequence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and mean sizes of the shoppers' purchase sequences and their itemsets."""
    return sequences.sequence_profile(_read_shopper_baskets(spark, data_dir))


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Find all itemsets that meet ``min_support`` (1% of baskets by default)."""
    return itemsets.frequent_itemsets(
        _read_baskets(spark, data_dir), min_support
    ).selectExpr(
        "array_join(items, ',') AS itemset", "size(items) AS n_items", "n_baskets"
    )


def frequent_sequences(
    spark: SparkSession, data_dir: str, min_support: float = 0.5, max_items: int = 10
) -> DataFrame:
    """Find sequential purchase patterns that meet ``min_support`` across shoppers, formatted like '7|3,12'."""
    baskets = _read_shopper_baskets(spark, data_dir)
    order_cols = ["bought_at", "basket_id"]
    return sequences.frequent_sequences(
        baskets, order_cols, min_support, max_items
    ).selectExpr(
        "array_join(transform(pattern, items -> array_join(items, ',')), '|') AS pattern_text",
        "size(flatten(pattern)) AS n_items",
        "n_sequences",
    )
