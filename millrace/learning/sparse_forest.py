"""Tree models for sparse examples, with classification or regression inferred from the labels."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from millrace.functions.numeric import array_sql
from millrace.learning import labels
from millrace.learning.tagging import sparse_vector
from millrace.learning.trees import TreeLearner
from millrace.operators.joins import size_aware_lookup_join
from millrace.operators.ordering import with_global_row_number
from millrace.operators.partitioning import repartition_by_id
from millrace.sources.sparse_text import SparseExamples

_LINE_KEY = ["file_path", "line_no"]


class ScoredExamples(NamedTuple):
    """Scored rows and the fitted model.

    ``classes`` is the class distribution (empty for regression). ``slots`` maps the original
    feature indices to positions in the model's feature vector.
    """

    rows: DataFrame
    classes: list[Row]
    model: Model
    slots: DataFrame


def _reindex_features(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign contiguous indices to the features seen in training, so no split is tried on an empty feature."""
    entries = df.select(*_LINE_KEY, "fold", F.inline(F.arrays_zip("indices", "values")))
    index_map = with_global_row_number(
        labels.train_fold(entries).select("indices").distinct(), ["indices"], "slot"
    )
    reindexed = (
        size_aware_lookup_join(entries, index_map, ["indices"])
        .groupBy(*_LINE_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("slot", "values"))).alias("cells"))
    )
    known_features = F.coalesce("cells", F.array())
    features = sparse_vector(
        max(index_map.count(), 1), known_features["slot"], known_features["values"]
    )
    return df.join(reindexed, _LINE_KEY, "left").withColumn(
        "inputs", features
    ), index_map.toDF("index", "slot")


def train_and_score(
    examples: SparseExamples, learner: TreeLearner, test_fraction: float = 0.2
) -> ScoredExamples | None:
    """Infer the task from the labels, train a model and add a ``prediction`` in the original label space.

    The inferred class count overrides the learner's. If there are no test files, ``test_fraction``
    of the examples are held out. Returns None if there are no training rows.
    """
    df = examples.rows
    if not examples.has_test_files:
        df = df.withColumn(
            "fold", labels.random_fold(_LINE_KEY, test_fraction, learner.seed)
        )

    classes = []
    target = F.col("label_value")
    prediction = F.col("prediction")
    if labels.label_profile(df, ["label_value"]).first().is_classification:
        classes = sorted(labels.class_distribution(df, "label_value").collect())
        class_labels = F.expr(array_sql([row.label_value for row in classes]))
        target = (F.array_position(class_labels, target) - 1).cast("double")
        prediction = F.get(class_labels, prediction.cast("int"))

    features_df, index_map = _reindex_features(df)
    prepared = features_df.select(
        *_LINE_KEY, "fold", "label_value", "inputs", target.alias("target")
    )
    prepared = repartition_by_id(prepared, _LINE_KEY, labels.train_fold(df).count())
    learner = replace(learner, n_classes=max(len(classes), 2) if classes else 0)
    model = learner.fit(labels.train_fold(prepared), "target")
    if model is None:
        return None
    return ScoredExamples(
        model.transform(prepared).withColumn("prediction", prediction),
        classes,
        model,
        index_map,
    )
