"""Label profiling, label indexing and train/test splitting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.draws import Draws
from millrace.functions.numeric import is_finite
from millrace.operators.joins import size_aware_lookup_join
from millrace.operators.ordering import with_global_row_number
from millrace.options import require_fraction

MAX_CLASSES = 1000


def train_fold(examples: DataFrame) -> DataFrame:
    return examples.filter(F.col("fold") == "train")


def random_fold(
    id_columns: Sequence[str], test_fraction: float = 0.2, seed: int = 5
) -> Column:
    """Assign 'test' with probability ``test_fraction``, else 'train', based only on the seed and row ID."""
    require_fraction(test_fraction=test_fraction)
    random_value = F.expr(Draws(seed).uniform("fold", *id_columns))
    return F.when(random_value < test_fraction, "test").otherwise("train")


def label_profile(
    examples: DataFrame, columns: Sequence[str], max_classes: int = MAX_CLASSES
) -> DataFrame:
    """Return one row per label column with summary statistics of its finite values.

    ``is_classification`` is true if all are whole numbers and at most ``max_classes`` are distinct.
    """
    value = F.col("value")
    counts = (
        examples.unpivot([], list(columns), "column_name", "value")
        .filter(is_finite(value))
        .groupBy("column_name", value)
        .agg(F.count("*").alias("n"))
    )
    zero_counts = examples.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("n")
    )
    return (
        counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.count(value).alias("n_distinct"),
            (F.count_if(value != F.rint(value)) > 0).alias("has_fraction"),
        )
        .withColumn(
            "is_classification",
            F.expr(f"NOT has_fraction AND n_distinct <= {max_classes}"),
        )
    )


def class_distribution(examples: DataFrame, label: str) -> DataFrame:
    """Return each label's ``class_index`` (in numeric order across both folds), fold counts and overall fraction."""
    counts = examples.groupBy(label).agg(
        F.count_if(F.col("fold") == "train").alias("n_train"),
        F.count_if(F.col("fold") == "test").alias("n_test"),
    )
    classes = with_global_row_number(counts, [label], "class_index")
    class_size = F.col("n_train") + F.col("n_test")
    total = classes.agg(F.sum(class_size)).first()[0] or 1
    return classes.select(
        label,
        F.col("class_index").cast("int"),
        "n_train",
        "n_test",
        (class_size / total).alias("fraction"),
    )


def index_labels(examples: DataFrame, classes: DataFrame, label: str) -> DataFrame:
    """Add ``class_index`` by looking up each example's label in the output of ``class_distribution``."""
    return size_aware_lookup_join(
        examples, classes.select(label, "class_index"), [label]
    )
