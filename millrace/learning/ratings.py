"""Preprocessing and evaluation of ratings with ``user_id``, ``product_id``, value and ``fold`` columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numeric import is_finite
from millrace.learning.labels import train_fold
from millrace.learning.metrics import rmse
from millrace.operators.joins import lookup_join

PAIR_KEY = ("user_id", "product_id")


def filter_valid_ratings(ratings: DataFrame, value_col: str) -> DataFrame:
    """Keep ratings with non-null user and product IDs and a finite value."""
    return (
        ratings.select(*PAIR_KEY, value_col, "fold")
        .dropna(subset=PAIR_KEY)
        .filter(is_finite(F.col(value_col)))
    )


def drop_leaked_pairs(ratings: DataFrame) -> DataFrame:
    """Keep all test rows and the training rows whose user-product pair is not in the test fold."""
    test = ratings.filter(F.col("fold") == "test")
    train = lookup_join(
        train_fold(ratings), test.select(*PAIR_KEY).distinct(), PAIR_KEY, "left_anti"
    )
    return test.unionByName(train)


def distinct_pairs(
    ratings: DataFrame, **aggregations: Callable[[Column], Column]
) -> DataFrame:
    """Deduplicate by user-product pair, assigning a pair to the test fold if it has any test rows.

    Each keyword maps a column to the function that aggregates duplicates within the assigned fold.
    This deduplicates and drops leaked pairs in a single shuffle.
    """
    is_test = F.col("fold") == "test"
    agg_exprs = (
        F.coalesce(
            aggregate(F.when(is_test, F.col(name))), aggregate(F.col(name))
        ).alias(name)
        for name, aggregate in aggregations.items()
    )
    return (
        ratings.filter(F.col("fold").isin("train", "test"))
        .groupBy(*PAIR_KEY)
        .agg(
            F.when(F.bool_or(is_test), "test").otherwise("train").alias("fold"),
            *agg_exprs
        )
    )


def drop_cold_starts(ratings: DataFrame) -> DataFrame:
    """Keep all training rows and the test rows whose user and product both appear in training."""
    train = train_fold(ratings)
    test = ratings.filter(F.col("fold") == "test")
    for id_col in PAIR_KEY:
        test = lookup_join(test, train.select(id_col).distinct(), [id_col], "left_semi")
    return train.unionByName(test)


def clamp_preference(prediction: Column) -> Column:
    """Clamp an implicit feedback prediction to [0, 1]."""
    return F.greatest(F.least(prediction, F.lit(1.0)), F.lit(0.0))


def rating_rmse(
    predictions: DataFrame, ratings: DataFrame, value_col: str, implicit: bool = False
) -> DataFrame:
    """Compute the row count and RMSE per fold for ratings that have a ``prediction``."""
    prediction = (
        clamp_preference(F.col("prediction")) if implicit else F.col("prediction")
    )
    return (
        lookup_join(
            ratings, predictions.select(*PAIR_KEY, "prediction").dropna(), PAIR_KEY
        )
        .groupBy("fold")
        .agg(
            F.count("*").alias("n_rows"),
            rmse(prediction, F.col(value_col)).alias("rmse"),
        )
    )
