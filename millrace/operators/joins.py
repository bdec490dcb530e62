"""Equi-joins that handle skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    UserDefinedType,
)

from millrace.operators.partitioning import get_parallelism
from millrace.storage.scratch import checkpoint

BROADCAST_BYTES = 32 << 20
_ROW_OVERHEAD_BYTES = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed, to a lookup table of any size with one row per key.

    Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime, and otherwise splits
    skewed partitions. It only splits if both sides are shuffled for this join and nothing downstream
    relies on their partitioning, which rules out a lookup that was grouped by the same key.
    Adding the key's hash to the join keys forces a dedicated shuffle. It also lets the sort
    compare numbers instead of strings with long common prefixes.
    """
    key_hash = F.xxhash64(*on).alias("_key_hash")
    joined_df = df.select("*", key_hash).join(
        lookup_df.select("*", key_hash), ["_key_hash", *on], how
    )
    return joined_df.drop("_key_hash")


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        field_sizes = (
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
        return sum(field_sizes, F.lit(_ROW_OVERHEAD_BYTES))
    if isinstance(data_type, (StringType, BinaryType)):
        return 8 + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(data_type, ArrayType):
        sizes = F.transform(
            value, lambda element: _estimate_bytes(element, data_type.elementType)
        )
        return 16 + F.coalesce(
            F.aggregate(sizes, F.lit(0).cast("long"), lambda total, size: total + size),
            F.lit(0),
        )
    if isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        return _estimate_bytes(F.map_keys(value), keys_type) + _estimate_bytes(
            F.map_values(value), values_type
        )
    if isinstance(data_type, UserDefinedType):
        return _estimate_bytes(F.unwrap_udt(value), data_type.sqlType())
    return F.lit(8)


def size_aware_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Like ``lookup_join``, but checkpoint the lookup table and estimate its size first.

    If it fits in ``broadcast_bytes``, it is broadcast and ``df`` is not shuffled.
    """
    lookup_df = checkpoint(lookup_df)
    row_bytes = _estimate_bytes(F.struct(*lookup_df.columns), lookup_df.schema)
    if (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes:
        return df.join(F.broadcast(lookup_df), list(on), how)
    return lookup_join(df, lookup_df, on, how)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    slice_rows: int,
) -> DataFrame:
    """Inner join on a key that may be heavily skewed on both sides.

    Such a key produces a huge output from a small input, which AQE does not detect. Each side of
    a hot key is salted by the hash of its ID column into slices of about ``slice_rows`` rows,
    and each pair of slices is joined independently. Both inputs are read twice.
    """

    def count_slices(side: str) -> Column:
        return F.ceil(F.count_if(F.col("side") == side) / slice_rows).alias(
            f"{side}_slices"
        )

    hot_keys = checkpoint(
        left.select(key, F.lit("left").alias("side"))
        .union(right.select(key, F.lit("right")))
        .groupBy(key)
        .agg(count_slices("left"), count_slices("right"))
        .filter("left_slices > 1 OR right_slices > 1")
    )
    n_partitions = get_parallelism(left.sparkSession)
    if hot_keys.isEmpty():
        return left.repartition(n_partitions, key).join(
            right.repartition(n_partitions, key), key
        )

    join_keys = [key, "left_slice", "right_slice"]

    def salt_and_replicate(
        df: DataFrame, id_column: str, side: str, other_side: str
    ) -> DataFrame:
        slice_id = F.expr(f"pmod(xxhash64({id_column}), coalesce({side}_slices, 1))")
        other_slice_ids = F.expr(f"sequence(0, greatest({other_side}_slices, 1) - 1)")
        return (
            size_aware_lookup_join(df, hot_keys, [key], "left")
            .withColumn(f"{side}_slice", slice_id)
            .withColumn(f"{other_side}_slice", F.explode(other_slice_ids))
            .drop("left_slices", "right_slices")
            .repartition(n_partitions, *join_keys)
        )

    salted_left = salt_and_replicate(left, left_id, "left", "right")
    salted_right = salt_and_replicate(right, right_id, "right", "left")
    return salted_left.join(salted_right, join_keys).drop("left_slice", "right_slice")
