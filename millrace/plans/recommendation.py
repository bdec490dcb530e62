"""Jobs that fit, save and apply matrix factorization models on ``ratings``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.learning.factorization import Factors, factorize
from millrace.learning.labels import train_fold
from millrace.learning.ratings import (
    clamp_preference,
    distinct_pairs,
    filter_valid_ratings,
)
from millrace.plans.examples import write_and_evaluate_predictions
from millrace.session import run_concurrently
from millrace.sources.tables import read_table
from millrace.storage.scratch import checkpoint
from millrace.storage.warehouse import Warehouse


def _read_deduplicated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_ratings = filter_valid_ratings(
        read_table(spark, data_dir, "ratings"), "rating"
    )
    return checkpoint(distinct_pairs(valid_ratings, rating=F.avg))


def _fit_and_write_factors(
    warehouse: Warehouse, pairs: DataFrame, rating_col: str, **params: float
) -> Factors:
    factors = factorize(train_fold(pairs), rating_col, **params)
    user_factors, product_factors = run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.replace, f"{rating_col}_user_factors", factors.users),
            partial(
                warehouse.replace, f"{rating_col}_product_factors", factors.products
            ),
        ],
    )
    return Factors(user_factors, product_factors, factors.rank)


def factorize_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank: int = 10,
    iterations: int = 10,
    strength: float = 0.1,
) -> DataFrame:
    """Fit factors on explicit ratings and score all user-product pairs except cold starts."""
    warehouse = Warehouse(spark, output_dir)
    pairs = _read_deduplicated_ratings(spark, data_dir)
    factors = _fit_and_write_factors(
        warehouse, pairs, "rating", rank=rank, iterations=iterations, strength=strength
    )
    return write_and_evaluate_predictions(
        warehouse, "factorize_ratings", factors.predict(pairs), "rating", is_class=False
    )


def factorize_implicit_feedback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank: int = 10,
    iterations: int = 10,
    strength: float = 0.1,
) -> DataFrame:
    """Fit factors on binary implicit feedback and predict a preference in [0, 1] for each pair."""
    valid_feedback = filter_valid_ratings(
        read_table(spark, data_dir, "ratings"), "liked"
    ).filter("liked IN (0, 1)")
    warehouse = Warehouse(spark, output_dir)
    pairs = checkpoint(distinct_pairs(valid_feedback, liked=F.max))
    factors = _fit_and_write_factors(
        warehouse,
        pairs,
        "liked",
        implicit=True,
        rank=rank,
        iterations=iterations,
        strength=strength,
    )
    predictions = factors.predict(pairs).withColumn(
        "prediction", clamp_preference(F.col("prediction"))
    )
    return write_and_evaluate_predictions(
        warehouse, "factorize_implicit_feedback", predictions, "liked", is_class=False
    )


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    rank: int = 10,
    iterations: int = 10,
    strength: float = 0.1,
) -> DataFrame:
    """Recommend the top ``k`` products for each user, without excluding already rated products."""
    warehouse = Warehouse(spark, output_dir)
    pairs = _read_deduplicated_ratings(spark, data_dir)
    factors = _fit_and_write_factors(
        warehouse, pairs, "rating", rank=rank, iterations=iterations, strength=strength
    )
    return factors.recommend("user_id", k)


def recommend_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    rank: int = 10,
    iterations: int = 10,
    strength: float = 0.1,
) -> DataFrame:
    """Recommend the top ``k`` users for each product."""
    warehouse = Warehouse(spark, output_dir)
    pairs = _read_deduplicated_ratings(spark, data_dir)
    factors = _fit_and_write_factors(
        warehouse, pairs, "rating", rank=rank, iterations=iterations, strength=strength
    )
    return factors.recommend("product_id", k)
