"""Batch jobs over the key-value records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.ids import hash_id, pad_id
from millrace.functions.parsing import to_int
from millrace.operators import keyvalue
from millrace.operators.caching import STORAGE_LEVELS, materialized
from millrace.session import create_small_dataframe
from millrace.sources.pair_store import write_pairs_if_absent
from millrace.sources.tables import read_table
from millrace.storage.warehouse import Warehouse


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_records").select("rec_key", "rec_value")


def kv_sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum integer values by string key. Keys with no integer values get a null total."""
    return keyvalue.sum_by_key(
        _pairs(spark, data_dir), "rec_key", to_int(F.col("rec_value"))
    )


def kv_sum_by_key_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum values by key, using only pairs whose key and value both parse as integers."""
    pairs = keyvalue.parse_integer_pairs(_pairs(spark, data_dir))
    return keyvalue.sum_by_key(pairs, "int_key", F.col("int_value"))


def kv_group_then_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the integer values for each key, then sum them."""
    totals = keyvalue.fold_by_key(
        _pairs(spark, data_dir),
        "rec_key",
        to_int(F.col("rec_value")),
        fold=keyvalue.sum_of_array,
        merge=keyvalue.sum_of_array,
    )
    return totals.withColumnRenamed("folded", "total")


def kv_sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all pairs by string key and assign row numbers."""
    return keyvalue.sort_by_key(_pairs(spark, data_dir), "rec_key")


def kv_sort_by_key_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the integer pairs numerically by key and assign row numbers."""
    return keyvalue.sort_by_key(
        keyvalue.parse_integer_pairs(_pairs(spark, data_dir)), "int_key"
    )


def kv_count(
    spark: SparkSession, data_dir: str, levels: tuple[str, ...] = tuple(STORAGE_LEVELS)
) -> DataFrame:
    """Persist and count the pairs at each storage level (by default memory, then disk)."""
    counts = []
    for level in levels:
        with materialized(_pairs(spark, data_dir), level) as cached:
            counts.append((level, cached.n_rows))
    return create_small_dataframe(spark, counts, "storage_level string, n_rows bigint")


def kv_count_odd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs with an odd key, and those with an odd value."""
    return _pairs(spark, data_dir).agg(
        keyvalue.count_odd("rec_key").alias("odd_keys"),
        keyvalue.count_odd("rec_value").alias("odd_values"),
    )


def kv_text_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the pairs as compressed text, unless an earlier run did, and read them back typed."""
    return write_pairs_if_absent(
        _pairs(spark, data_dir), Warehouse(spark, output_dir).path("pair_store")
    )


def kv_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the pairs: row count, distinct key, value and pair counts, and field lengths."""
    return keyvalue.profile_pairs(_pairs(spark, data_dir))


def kv_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of keys, values and pairs for each input stream."""
    return keyvalue.profile_pairs_approx(
        read_table(spark, data_dir, "kv_records"), "stream_no"
    )


def kv_encode_ids(spark: SparkSession, data_dir: str, width: int = 10) -> DataFrame:
    """Encode each distinct record ID as two fixed-width string keys, one zero-padded and one hashed."""
    record_id = F.col("record_id")
    keys = {
        "padded_id": pad_id(record_id, width),
        "hashed_id": hash_id(record_id, width),
    }
    return (
        read_table(spark, data_dir, "kv_records")
        .select(record_id)
        .distinct()
        .withColumns(keys)
    )
