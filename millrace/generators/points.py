"""Generators for random feature vectors with ground-truth labels or clusters."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.draws import Draws
from millrace.functions.numeric import array_of, array_sql, weighted_sum
from millrace.generators.rows import row_ids, with_features
from millrace.operators.projection import with_columns_computed_once
from millrace.options import require_choice, require_fraction, require_positive

VECTOR_KINDS = ("normal", "uniform")
CLASS_KINDS = ("shifted", "absolute", "categorical")
_CATEGORY_CODES = 6


class Clusters(NamedTuple):
    points: DataFrame
    centres: np.ndarray
    shares: np.ndarray


class Mixture(NamedTuple):
    points: DataFrame
    means: np.ndarray
    factors: np.ndarray


def _with_binary_label(df: DataFrame, sampler: Draws, zero_share: float) -> DataFrame:
    require_fraction(zero_share=zero_share)
    label = f"double({sampler.uniform('label', 'row_id')} >= {zero_share!r}D)"
    return df.withColumn("binary_label", F.expr(label))


def vectors(
    spark: SparkSession,
    n_rows: int,
    width: int = 20,
    kind: str = "normal",
    seed: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """Generate vectors of i.i.d. features, either standard normal or uniform on [0, 1)."""
    require_choice("kind", kind, VECTOR_KINDS)
    sampler = Draws(seed).child("vectors")
    sample_sql = sampler.normal if kind == "normal" else sampler.uniform
    df = row_ids(spark, n_rows, width, partitions)
    return with_features(df, width, lambda i: sample_sql(kind, "row_id", i))


def linear_points(
    spark: SparkSession,
    n_rows: int,
    width: int = 20,
    intercept: float = 0.2,
    noise: float = 0.1,
    seed: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """Generate features on [-1, 1), a noisy linear ``response`` and a binary label from its sign."""
    sampler = Draws(seed).child("linear")
    df = row_ids(spark, n_rows, width, partitions)
    df = with_features(
        df, width, lambda i: f"2 * {sampler.uniform('feature', 'row_id', i)} - 1"
    )
    signal = weighted_sum("features", sampler.once("weights").random(width)) + intercept
    return df.withColumn(
        "response", signal + noise * F.expr(sampler.normal("noise", "row_id"))
    ).selectExpr(
        "row_id", "response", "double(response >= 0) AS binary_label", "features"
    )


def class_points(
    spark: SparkSession,
    n_rows: int,
    width: int = 20,
    kind: str = "shifted",
    zero_share: float = 0.3,
    shift: float = 1.0,
    seed: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """Generate binary classification examples.

    'shifted' features are standard normal plus ``shift`` times the label, and 'absolute' features are
    their absolute values. 'categorical' features are codes from 0 to 5, independent of the label.
    """
    require_choice("kind", kind, CLASS_KINDS)
    sampler = Draws(seed).child(kind)

    def feature_sql(i: str) -> str:
        if kind == "categorical":
            return f"double({sampler.integer(_CATEGORY_CODES, 'code', 'row_id', i)})"
        shifted = (
            f"{sampler.normal('feature', 'row_id', i)} + binary_label * {shift!r}D"
        )
        return f"abs({shifted})" if kind == "absolute" else shifted

    df = _with_binary_label(
        row_ids(spark, n_rows, width, partitions), sampler, zero_share
    )
    return with_features(df, width, feature_sql)


def binary_points(
    spark: SparkSession,
    n_rows: int,
    width: int = 20,
    zero_share: float = 0.3,
    seed: int = 5,
    partitions: int | None = None,
) -> DataFrame:
    """Generate independent binary labels and features, so there is no signal to learn."""
    sampler = Draws(seed).child("binary")
    df = _with_binary_label(
        row_ids(spark, n_rows, width, partitions), sampler, zero_share
    )
    return with_features(
        df,
        width,
        lambda i: f"double({sampler.uniform('feature', 'row_id', i)} >= {zero_share!r}D)",
    )


def cluster_points(
    spark: SparkSession,
    n_rows: int,
    width: int = 20,
    n_centres: int = 20,
    seed: int = 5,
    partitions: int | None = None,
) -> Clusters:
    """Generate unit-variance Gaussian clusters around randomly placed, scaled and weighted centroids."""
    require_positive(n_centres=n_centres)
    sampler = Draws(seed).child("clusters")
    rng = sampler.once("centres")
    centroids = rng.uniform(-1, 1, (n_centres, width)) * rng.integers(
        -10, 10, (n_centres, 1)
    )
    weights = rng.random(n_centres)
    weights /= weights.sum()

    df = row_ids(spark, n_rows, width, partitions)
    df = with_features(df, width, lambda i: sampler.normal("noise", "row_id", i))
    df = df.withColumn(
        "centre_no", F.expr(sampler.weighted(weights, "centre", "row_id"))
    )
    df = with_columns_computed_once(
        df, centre=F.expr(f"{array_sql(centroids)}[centre_no]")
    )
    features = array_of(width, lambda i: f"centre[{i}] + features[{i}]")
    return Clusters(
        df.selectExpr("row_id", "centre_no", f"{features} AS features"),
        centroids,
        weights,
    )


def mixture_points(
    spark: SparkSession,
    n_rows: int,
    width: int = 10,
    n_components: int = 20,
    seed: int = 5,
    partitions: int | None = None,
) -> Mixture:
    """Sample an equally weighted Gaussian mixture as ``mean + factor @ z``, with ``z`` standard normal."""
    require_positive(width=width, n_components=n_components)
    sampler = Draws(seed).child("mixture")
    rng = sampler.once("components")
    means = rng.standard_normal((n_components, width))
    factors = rng.standard_normal((n_components, width, width))

    # Accumulate the matrix-vector product by column so each normal sample is evaluated only once.
    factor_columns = f"{array_sql(factors.transpose(0, 2, 1))}[component_no]"
    terms = f"transform({factor_columns}, (axis, i) -> struct(axis, {sampler.normal('z', 'row_id', 'i')} AS z))"
    add_term = "(point, term) -> zip_with(point, term.axis, (x, a) -> x + a * term.z)"
    features = f"aggregate({terms}, {array_sql(means)}[component_no], {add_term})"
    df = (
        row_ids(spark, n_rows, width * width, partitions)
        .withColumn(
            "component_no",
            F.expr(f"int({sampler.integer(n_components, 'pick', 'row_id')})"),
        )
        .withColumn("features", F.expr(features))
    )
    return Mixture(df, means, factors)
