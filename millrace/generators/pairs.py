"""Generators for uniform random key-value pairs and ratings."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.draws import Draws
from millrace.functions.ids import hash_id, pad_id
from millrace.generators.rows import row_ids
from millrace.learning.ratings import distinct_pairs, drop_cold_starts
from millrace.options import require_positive
from millrace.storage.scratch import checkpoint


def key_value_pairs(
    spark: SparkSession,
    n_rows: int,
    n_keys: int = 20_000,
    n_values: int = 1_000_000,
    key_width: int = 10,
    value_width: int = 10,
    seed: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """Generate pairs as integers, zero-padded strings and hashes. Only selected columns are computed."""
    require_positive(n_keys=n_keys, n_values=n_values)
    for name, cardinality, width in (
        ("keys", n_keys, key_width),
        ("values", n_values, value_width),
    ):
        if cardinality > 10**width:
            raise ValueError(
                f"{cardinality} different {name} do not fit in {width} digits"
            )
    sampler = Draws(seed).child("pairs")
    pairs_df = row_ids(spark, n_rows, 2, partitions).selectExpr(
        "row_id",
        f"int({sampler.integer(n_keys, 'key', 'row_id')}) AS int_key",
        f"int({sampler.integer(n_values, 'value', 'row_id')}) AS int_value",
    )
    key, value = F.col("int_key"), F.col("int_value")
    return pairs_df.withColumns(
        {
            "padded_key": pad_id(key, key_width),
            "padded_value": pad_id(value, value_width),
            "hashed_key": hash_id(key, key_width),
            "hashed_value": hash_id(value, value_width),
        }
    )


def ratings(
    spark: SparkSession,
    n_train: int,
    n_users: int,
    n_products: int,
    implicit: bool = False,
    seed: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """Generate ``n_train`` training ratings and a quarter as many test ratings, then filter for evaluation.

    User-product pairs are deduplicated, and cold-start users and products are dropped from the test
    set. Ratings are uniform on [0, 5), or 0 or 1 with equal probability if ``implicit`` is set.
    """
    sampler = Draws(seed).child("ratings")
    pairs_df = row_ids(
        spark, n_train + math.ceil(n_train / 4), 2, partitions
    ).selectExpr(
        f"{sampler.integer(n_users, 'user', 'row_id')} AS user_id",
        f"{sampler.integer(n_products, 'product', 'row_id')} AS product_id",
        f"if(row_id < {n_train}, 'train', 'test') AS fold",
    )
    # Sample each pair's rating after filtering to keep the column out of the shuffles.
    uniform_sample = sampler.uniform("rating", "user_id", "product_id")
    rating = f"double({uniform_sample} >= 0.5)" if implicit else f"5 * {uniform_sample}"
    return drop_cold_starts(checkpoint(distinct_pairs(pairs_df))).withColumn(
        "rating", F.expr(rating)
    )
