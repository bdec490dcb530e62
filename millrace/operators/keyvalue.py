"""Aggregation, sorting and profiling of key-value pairs.

String pairs have the columns ``rec_key`` and ``rec_value``; integer pairs have ``int_key`` and
``int_value``.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.functions.parsing import to_int
from millrace.operators.joins import size_aware_lookup_join
from millrace.operators.ordering import with_global_row_number
from millrace.operators.partitioning import salt
from millrace.operators.projection import with_columns_computed_once
from millrace.storage.scratch import checkpoint

# Approximate limit on the number of values a task collects for one key.
MAX_SLICE_VALUES = 50_000
# Enough runs per slice for hashing to balance the slice sizes.
_RUNS_PER_SLICE = 100
# 2^15 HyperLogLog registers give a standard error of 0.6%.
_SKETCH_BITS = 15


def parse_integer_pairs(pairs: DataFrame) -> DataFrame:
    """Parse string pairs as 32-bit integers, dropping rows with an invalid key or value."""
    parsed = with_columns_computed_once(
        pairs, int_key=to_int(F.col("rec_key")), int_value=to_int(F.col("rec_value"))
    )
    return parsed.select("int_key", "int_value").dropna()


def sum_by_key(pairs: DataFrame, key: str, value: Column) -> DataFrame:
    """Sum an integer value per key into a 64-bit ``total``, using map-side partial aggregation."""
    return pairs.groupBy(key).agg(F.sum(value).alias("total"))


def _salt_hot_keys(
    values: DataFrame, hot_keys: DataFrame, max_run_length: int
) -> DataFrame:
    """Add a ``slice`` column that salts hot keys and is null for all other keys.

    Duplicate values are counted and distributed in runs, so the assignment is independent of row order.
    """
    values = size_aware_lookup_join(values, hot_keys, ["group"], "left")
    runs = (
        values.where("n_slices IS NOT NULL")
        .withColumn("salt", salt("value"))
        .groupBy("group", "n_slices", "value", "salt")
        .count()
        .withColumn(
            "start", F.expr(f"explode(sequence(0, count - 1, {max_run_length}))")
        )
    )
    run_values = F.array_repeat(
        "value", F.expr(f"int(least(count - start, {max_run_length}))")
    )
    slice_id = F.pmod(F.xxhash64("salt", "start"), "n_slices")
    salted_df = runs.select(
        "group", slice_id.alias("slice"), F.explode(run_values).alias("value")
    )
    return salted_df.unionByName(
        values.where("n_slices IS NULL").drop("n_slices"), allowMissingColumns=True
    )


def fold_by_key(
    pairs: DataFrame,
    key: str,
    value: Column,
    fold: Callable[[Column], Column],
    merge: Callable[[Column], Column],
    max_group_values: int = MAX_SLICE_VALUES,
) -> DataFrame:
    """Collect and fold the non-null values of each key, returning ``n_values`` and ``folded``.

    ``fold`` receives an unordered array of all values for a key. A key with more than
    ``max_group_values`` values is too large for one task, so it is salted into slices, each slice is
    folded, and ``merge`` receives the array of partial results. Use ``fold_whole_groups`` if partial
    results cannot be merged.
    """
    # Wrap the key in a struct so that null keys match their count in the join.
    keyed_df = with_columns_computed_once(pairs, _value=value).select(
        F.struct(key), "_value"
    )
    values = keyed_df.toDF("group", "value").dropna()
    hot_keys = checkpoint(
        values.groupBy("group")
        .agg(F.ceil(F.count("*") / max_group_values).alias("n_slices"))
        .where("n_slices > 1")
    )

    def fold_groups(df: DataFrame, *subkeys: str) -> DataFrame:
        groups = (
            df.select(f"group.{key}", *subkeys, "value")
            .repartition(key, *subkeys)
            .groupBy(key, *subkeys)
        )
        return groups.agg(
            F.count("*").alias("n_values"),
            fold(F.collect_list("value")).alias("folded"),
        )

    if hot_keys.isEmpty():
        return fold_groups(values)
    partial_df = fold_groups(
        _salt_hot_keys(values, hot_keys, max(1, max_group_values // _RUNS_PER_SLICE)),
        "slice",
    )
    partial_results = F.collect_list("folded")
    folded = F.when(F.count("*") > 1, merge(partial_results)).otherwise(
        F.get(partial_results, 0)
    )
    return partial_df.groupBy(key).agg(
        F.sum("n_values").alias("n_values"), folded.alias("folded")
    )


def fold_whole_groups(
    pairs: DataFrame,
    key: str,
    value: Column,
    fold: Callable[[Iterator[pa.Array]], object],
    result_type: str,
) -> DataFrame:
    """Like ``fold_by_key``, for a fold that must process all values of a key in one call.

    ``fold`` receives an iterator of Arrow arrays, so groups need not fit in memory. A single task
    still reads the whole group, so prefer ``fold_by_key`` when partial results can be merged.
    """
    values = (
        with_columns_computed_once(pairs, _value=value)
        .select(key, "_value")
        .dropna(subset="_value")
    )
    schema = StructType(
        [
            values.schema[key],
            *StructType.fromDDL(f"n_values bigint, folded {result_type}"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def fold_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        n_values = 0

        def count_and_extract_values(batch: pa.RecordBatch) -> pa.Array:
            nonlocal n_values
            n_values += batch.num_rows
            return batch["_value"]

        folded = fold(map(count_and_extract_values, batches))
        n_unread = sum(batch.num_rows for batch in batches)
        yield pa.record_batch(
            [[group_key[0].as_py()], [n_values + n_unread], [folded]],
            schema=arrow_schema,
        )

    return values.groupBy(key).applyInArrow(fold_group, schema)


def sum_of_array(values: Column) -> Column:
    """Sum an array as a 64-bit integer. Can be used as both ``fold`` and ``merge``."""
    return F.aggregate(
        values, F.lit(0).cast("bigint"), lambda total, value: total + value
    )


def sort_by_key(pairs: DataFrame, key: str) -> DataFrame:
    """Sort pairs by ascending key, nulls first, and add a 1-based ``sort_position``."""
    return with_global_row_number(pairs, [key], "sort_position", 1).select(
        "sort_position", *pairs.columns
    )


def count_odd(column: str) -> Column:
    """Return an aggregate that counts rows where a string column holds an odd 32-bit integer."""
    return F.count_if(to_int(F.col(column)).bitwiseAND(1) == 1)


def profile_pairs(pairs: DataFrame) -> DataFrame:
    """Return the row count, exact distinct counts of keys, values and pairs, and min/max key and value lengths."""
    return pairs.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("rec_key").alias("distinct_keys"),
        F.count_distinct("rec_value").alias("distinct_values"),
        F.count_distinct("rec_key", "rec_value").alias("distinct_pairs"),
        F.min(F.length("rec_key")).alias("min_key_length"),
        F.max(F.length("rec_key")).alias("max_key_length"),
        F.min(F.length("rec_value")).alias("min_value_length"),
        F.max(F.length("rec_value")).alias("max_value_length"),
    )


def _estimate_distinct(*columns: str) -> Column:
    # Hash the input because the HLL sketch skips empty strings and accepts only one column.
    all_non_null = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    sketch = F.hll_sketch_agg(F.when(all_non_null, F.xxhash64(*columns)), _SKETCH_BITS)
    return F.hll_sketch_estimate(sketch)


def profile_pairs_approx(pairs: DataFrame, by: str) -> DataFrame:
    """Return exact row counts and approximate distinct counts per group, shuffling sketches instead of rows."""
    return pairs.groupBy(by).agg(
        F.count("*").alias("n_rows"),
        _estimate_distinct("rec_key").alias("distinct_keys"),
        _estimate_distinct("rec_value").alias("distinct_values"),
        _estimate_distinct("rec_key", "rec_value").alias("distinct_pairs"),
    )
