"""Examples with categorical and numeric features, labeled by a random balanced decision tree."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.draws import Draws
from millrace.functions.numeric import array_sql
from millrace.generators.rows import row_ids, with_features
from millrace.learning.tagging import validate_class_count
from millrace.options import require_fraction, require_positive

_HIGH_ARITY = 20


class Split(NamedTuple):
    """A tree split. Rows go to the right child if the feature exceeds ``threshold`` or is in ``codes``."""

    feature: int
    threshold: float | None
    codes: list[int] | None


class TreePoints(NamedTuple):
    """Generated examples and the decision tree that labeled them.

    ``splits[n - 1]`` is node n, with children 2n and 2n + 1. An arity of 0 marks a numeric feature.
    """

    points: DataFrame
    arities: list[int]
    splits: list[Split]
    leaf_labels: list[float]


def _random_splits(
    rng: np.random.Generator, arities: Sequence[int], depth: int
) -> list[Split]:
    splits: list[Split] = []
    for node in range(1, 2**depth):
        ancestor_features = [
            splits[(node >> levels_up) - 1].feature
            for levels_up in range(1, node.bit_length())
        ]
        feature = int(
            rng.choice(np.setdiff1d(np.arange(len(arities)), ancestor_features))
        )
        if arities[feature]:
            codes = rng.permutation(arities[feature])[
                : rng.integers(1, arities[feature])
            ]
            splits.append(Split(feature, None, sorted(codes.tolist())))
        else:
            splits.append(Split(feature, rng.random(), None))
    return splits


def _random_labels(rng: np.random.Generator, n_classes: int, depth: int) -> list[float]:
    if n_classes == 0:
        return rng.random(2**depth).tolist()
    sibling_labels = [
        rng.choice(n_classes, 2, replace=False) for _ in range(2 ** (depth - 1))
    ]
    return np.concatenate(sibling_labels).astype(float).tolist()


def _leaf_sql(splits: Sequence[Split], depth: int) -> str:
    """Return SQL that traverses the tree to find a row's leaf index.

    The tree is encoded as constant arrays. Category sets are bitmasks, with 0 for a numeric split.
    """
    value = (
        f"features[{array_sql([split.feature for split in splits], 'int')}[node - 1]]"
    )
    threshold = f"{array_sql([split.threshold or 0.0 for split in splits])}[node - 1]"
    masks = [sum(1 << code for code in split.codes or ()) for split in splits]
    mask = f"{array_sql(masks, 'int')}[node - 1]"
    child_offset = (
        f"if({mask} = 0, int({value} > {threshold}), bit_get({mask}, int({value})))"
    )
    return f"aggregate(sequence(1, {depth}), 1, (node, level) -> 2 * node + {child_offset}) - {2**depth}"


def tree_points(
    spark: SparkSession,
    n_rows: int,
    width: int = 20,
    n_classes: int = 2,
    depth: int = 5,
    categorical_share: float = 0.5,
    binary_share: float = 0.5,
    seed: int = 5,
    partitions: int | None = None,
) -> TreePoints:
    """Generate uniform features (binary, 20-category, then numeric) with a leaf index and a label.

    ``binary_share`` is the fraction of categorical features that are binary. No path splits on the
    same feature twice, and sibling leaves have different labels. With ``n_classes=0``, labels are
    continuous on [0, 1).
    """
    validate_class_count(n_classes)
    require_positive(depth=depth)
    require_fraction(categorical_share=categorical_share, binary_share=binary_share)
    if depth > width:
        raise ValueError(f"a tree of depth {depth} needs as many features, not {width}")
    n_categorical = int(width * categorical_share)
    n_binary = int(n_categorical * binary_share)
    arities = [2] * n_binary + [_HIGH_ARITY] * (n_categorical - n_binary)
    arities += [0] * (width - n_categorical)

    sampler = Draws(seed).child("tree")
    splits = _random_splits(sampler.once("splits"), arities, depth)
    leaf_labels = _random_labels(sampler.once("labels"), n_classes, depth)

    def feature_sql(i: str) -> str:
        uniform_sample = sampler.uniform("feature", "row_id", i)
        code = f"floor({uniform_sample} * if({i} < {n_binary}, 2, {_HIGH_ARITY}))"
        return f"if({i} < {n_categorical}, double({code}), {uniform_sample})"

    points_df = (
        with_features(row_ids(spark, n_rows, width, partitions), width, feature_sql)
        .withColumn("leaf_no", F.expr(_leaf_sql(splits, depth)))
        .selectExpr(
            "row_id",
            "leaf_no",
            f"{array_sql(leaf_labels)}[leaf_no] AS label",
            "features",
        )
    )
    return TreePoints(points_df, arities, splits, leaf_labels)
