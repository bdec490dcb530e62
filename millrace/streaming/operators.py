"""Running and sliding-window aggregations for both streaming and batch DataFrames."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.parsing import to_int, to_long, words
from millrace.operators.projection import with_columns_computed_once
from millrace.options import require_positive

PANE_KEYS = ("pane_start", "rec_key", "salt")
NUM_PANE_SALTS = 64

_MICROS_PER_SECOND = 1_000_000
_WINDOW_BOUNDS = ("window.start AS window_start", "window.end AS window_end")


@dataclass(frozen=True)
class SlidingWindows:
    """Windows of ``length`` seconds, starting every ``slide`` seconds, over the event-time column ``time``.

    ``lateness`` is the watermark delay: windows behind the watermark are closed and evicted from
    the state store. If it is unset, late records are always accepted and no window is ever evicted.
    """

    time: str = "arrived_at"
    length: float = 10
    slide: float = 2
    lateness: str | None = None

    def __post_init__(self) -> None:
        require_positive(length=self.length, slide=self.slide)

    def panes(self) -> "SlidingWindows":
        """Return the largest tumbling windows (panes) that evenly divide both the length and the slide."""
        pane_seconds = (
            math.gcd(
                round(self.length * _MICROS_PER_SECOND),
                round(self.slide * _MICROS_PER_SECOND),
            )
            / _MICROS_PER_SECOND
        )
        return replace(self, length=pane_seconds, slide=pane_seconds)

    def around(self, time_col: str) -> Column:
        return F.window(time_col, f"{self.length:f} seconds", f"{self.slide:f} seconds")

    def aggregate_by_key(
        self, records: DataFrame, *extra_keys: str, **aggregates: Column
    ) -> DataFrame:
        if self.lateness:
            records = records.withWatermark(self.time, self.lateness)
        return (
            records.groupBy(self.around(self.time), "rec_key", *extra_keys)
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
            .selectExpr(*_WINDOW_BOUNDS, "rec_key", *extra_keys, *aggregates)
        )


def running_sum_by_key(records: DataFrame) -> DataFrame:
    """Return the running sum of 64-bit integer values per key, or null while the sum overflows 64 bits.

    The state is a wide decimal, so intermediate overflow does not make the result order-dependent.
    """
    return (
        with_columns_computed_once(records, value=to_long(F.col("rec_value")))
        .dropna(subset="value")
        .groupBy("rec_key")
        .agg(
            F.sum(F.col("value").cast("decimal(28, 0)"))
            .try_cast("bigint")
            .alias("total")
        )
    )


def window_sum_by_key(records: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Return the count and sum of 32-bit integer values per key and window."""
    parsed_df = with_columns_computed_once(
        records, value=to_int(F.col("rec_value"))
    ).dropna(subset="value")
    return windows.aggregate_by_key(
        parsed_df, n_values=F.count("*"), total=F.sum("value")
    )


def collect_pane_values(
    records: DataFrame, windows: SlidingWindows, n_salts: int = NUM_PANE_SALTS
) -> DataFrame:
    """Collect the non-null values for each key and pane into at most ``n_salts`` rows.

    Panes store each value in the streaming state once rather than once per window. Salting spreads
    a hot key's values across tasks, and a new record rewrites only the row it belongs to.
    """
    salted_df = records.dropna(subset="rec_value").withColumn(
        "salt", F.pmod(F.hash("record_id"), F.lit(n_salts))
    )
    entry = F.struct(
        F.unix_micros(windows.time).alias("micros"), "record_id", "rec_value"
    )
    panes_df = windows.panes().aggregate_by_key(
        salted_df, "salt", entries=F.collect_list(entry)
    )
    return panes_df.withColumnRenamed("window_start", "pane_start").drop("window_end")


def merge_panes_into_windows(panes_df: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Merge a batch of panes into an array of values per key and window, ordered by time, then ``record_id``."""
    sorted_values = F.sort_array(F.flatten(F.collect_list("entries")))["rec_value"]
    return (
        panes_df.select(windows.around("pane_start"), "rec_key", "entries")
        .selectExpr(*_WINDOW_BOUNDS, "rec_key", "entries")
        .groupBy("window_start", "window_end", "rec_key")
        .agg(
            F.sum(F.size("entries")).alias("n_values"),
            sorted_values.alias("rec_values"),
        )
    )


def joined_values(windowed_df: DataFrame) -> DataFrame:
    """Concatenate each array of values from ``merge_panes_into_windows`` into a single string."""
    concatenated = F.array_join("rec_values", "").alias("joined_values")
    return windowed_df.select("window_start", "window_end", "rec_key", concatenated)


def running_word_count(lines: DataFrame) -> DataFrame:
    """Return the running count of each space-separated word."""
    return (
        lines.select(F.explode(words(F.col("line"))).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )
