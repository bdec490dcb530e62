"""Read sparse labeled examples in LibSVM format: ``<label> <index>:<value> ...``, with 1-based indices.

Spark's built-in reader fails on the first invalid line; this reader counts and skips invalid lines.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import is_finite_vector
from millrace.functions.parsing import DECIMAL, matches, to_double
from millrace.operators.joins import union_all
from millrace.operators.partitioning import repartition_small_scan
from millrace.operators.projection import with_columns_computed_once
from millrace.sources.lines import in_folder, read_lines, top_level_folder
from millrace.storage.scratch import checkpoint

log = logging.getLogger(__name__)

_EXAMPLE_PATTERN = rf" *+{DECIMAL}(?: ++[0-9]{{1,9}}:{DECIMAL})*+ *+"


class SparseExamples(NamedTuple):
    """Parsed examples. ``rows`` has file_path, line_no, fold, label_value and the indices and values arrays."""

    rows: DataFrame
    width: int
    n_rejected: int
    has_test_files: bool


def parse_labeled_lines(lines: DataFrame) -> DataFrame:
    """Return the lines under ``train/`` and ``test/`` with ``fold`` and ``label_value`` (null if invalid)."""
    label = to_double(F.substring_index(F.ltrim("line"), " ", 1))
    train_test_lines = lines.filter(in_folder("train") | in_folder("test"))
    return with_columns_computed_once(
        train_test_lines, fold=top_level_folder(), label_value=label
    )


def parse_sparse_examples(lines: DataFrame) -> SparseExamples:
    """Parse the valid lines under ``train/`` and ``test/``, inferring vector width from the training data.

    A line is rejected if it is malformed, contains a non-finite number, has indices that are not
    positive and strictly increasing, or is a test line with an index greater than the width.
    """
    line = F.col("line")
    indices = F.col("indices")
    values = F.col("values")
    well_formed_line = F.when(
        matches(line, _EXAMPLE_PATTERN) & F.isnotnull("label_value"), line
    )
    has_valid_indices = (indices == F.array_distinct(F.sort_array(indices))) & (
        F.get(indices, 0) >= 1
    )
    max_index = F.when(F.size(indices) == 0, 0).when(
        has_valid_indices & is_finite_vector(values, F.size(indices)),
        F.array_max(indices),
    )
    parsed_df = checkpoint(
        repartition_small_scan(parse_labeled_lines(lines))
        .withColumn("line", well_formed_line)
        .withColumn(
            "indices",
            F.regexp_extract_all(line, F.lit(" ([0-9]+):")).cast("array<int>"),
        )
        .withColumn(
            "values",
            F.regexp_extract_all(line, F.lit(":([^ ]+)")).cast("array<double>"),
        )
        .withColumn("top_index", max_index)
        .drop("line")
    )
    width, n_test_lines = parsed_df.selectExpr(
        "coalesce(max(top_index) FILTER (WHERE fold = 'train'), 0)",
        "count_if(fold = 'test')",
    ).first()
    is_valid = F.coalesce(F.col("top_index") <= width, F.lit(False))
    n_rejected = parsed_df.filter(~is_valid).count()
    if n_rejected:
        log.warning("Rejected %d lines of sparse examples", n_rejected)
    return SparseExamples(
        parsed_df.filter(is_valid).drop("top_index"),
        width,
        n_rejected,
        n_test_lines > 0,
    )


def read_sparse_examples(
    spark: SparkSession, train_path: str, test_path: str | None = None
) -> SparseExamples:
    """Read training and test files or directories from any path and apply ``parse_sparse_examples``."""
    fold_dfs = (
        read_lines(spark, path).withColumn(
            "file_path", F.concat(F.lit(f"{fold}/"), "file_path")
        )
        for fold, path in (("train", train_path), ("test", test_path))
        if path
    )
    return parse_sparse_examples(union_all(fold_dfs))
