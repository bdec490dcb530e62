"""Key-value workloads. All trials share one generated dataset."""

from contextlib import ExitStack
from dataclasses import dataclass
from typing import ClassVar, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parsing import to_int
from millrace.generators.pairs import key_value_pairs
from millrace.operators import keyvalue
from millrace.operators.caching import materialized
from millrace.operators.joins import size_aware_lookup_join
from millrace.operators.ordering import sort_globally
from millrace.sources.pair_store import write_pairs_if_absent
from millrace.storage.scratch import create_scratch_dir
from millrace.workloads.base import TimedWorkload


@dataclass(frozen=True)
class KeyValueWorkload(TimedWorkload):
    """Base class for key-value workloads.

    With ``persistent_type="hdfs"``, pairs are stored as text files and existing files are reused.
    """

    num_records: int = 1_000_000
    unique_keys: int = 20_000
    unique_values: int = 1_000_000
    key_length: int = 10
    value_length: int = 10
    hash_records: bool = False
    persistent_type: Literal["memory", "disk", "hdfs"] = "memory"
    storage_location: str = ""

    fresh_input = False
    integers: ClassVar[bool] = False

    def generate(self, spark: SparkSession, seed: int) -> DataFrame:
        pairs_df = key_value_pairs(
            spark,
            self.num_records,
            self.unique_keys,
            self.unique_values,
            self.key_length,
            self.value_length,
            seed,
            self.num_partitions,
        )
        if self.integers:
            return pairs_df.select("int_key", "int_value")
        prefix = "hashed" if self.hash_records else "padded"
        return pairs_df.select(f"{prefix}_key", f"{prefix}_value").toDF(
            "rec_key", "rec_value"
        )

    def keep(self, df: DataFrame, stack: ExitStack) -> DataFrame:
        if self.persistent_type != "hdfs":
            return stack.enter_context(materialized(df, self.persistent_type)).rows
        string_df = df.select([F.col(name).cast("string") for name in df.columns])
        storage_dir = self.storage_location or create_scratch_dir(df.sparkSession)
        return write_pairs_if_absent(
            string_df.toDF("rec_key", "rec_value"), storage_dir
        ).select(*df.columns)


class SumByKey(KeyValueWorkload):
    def compute(self, df: DataFrame) -> DataFrame:
        return keyvalue.sum_by_key(df, "rec_key", to_int(F.col("rec_value")))


class SumByIntegerKey(KeyValueWorkload):
    integers = True

    def compute(self, df: DataFrame) -> DataFrame:
        return keyvalue.sum_by_key(df, "int_key", F.col("int_value"))


class GroupThenSum(KeyValueWorkload):
    def compute(self, df: DataFrame) -> DataFrame:
        value = to_int(F.col("rec_value"))
        sum_fn = keyvalue.sum_of_array
        return keyvalue.fold_by_key(df, "rec_key", value, fold=sum_fn, merge=sum_fn)


class SortByKey(KeyValueWorkload):
    def compute(self, df: DataFrame) -> DataFrame:
        return sort_globally(df, df.columns[:1])


class SortByIntegerKey(SortByKey):
    integers = True


class CountPairs(KeyValueWorkload):
    def compute(self, df: DataFrame) -> int:
        return df.count()


@dataclass(frozen=True)
class CountOdd(KeyValueWorkload):
    column: Literal["key", "value"] = "key"

    def compute(self, df: DataFrame) -> DataFrame:
        return df.agg(keyvalue.count_odd(f"rec_{self.column}"))


@dataclass(frozen=True)
class BroadcastLookup(KeyValueWorkload):
    """Semi-joins the pairs against a lookup table of the integer keys in ``[0, broadcast_size)``."""

    broadcast_size: int = 10_000

    integers = True

    def compute(self, df: DataFrame) -> DataFrame:
        lookup_df = df.sparkSession.range(self.broadcast_size).toDF("int_key")
        return size_aware_lookup_join(df, lookup_df, ["int_key"], "left_semi")
