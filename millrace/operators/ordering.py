"""Row numbers, running sums and forward fills without a single-partition window.

Each operator splits the ordered data into ranges, processes them in parallel, and then adjusts each
range using a small aggregate of the preceding ranges.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.functions.numeric import array_sql
from millrace.operators.partitioning import salt
from millrace.storage.scratch import checkpoint

CHUNK_LINES = 25_000


@dataclass(frozen=True)
class LineOrder:
    """Computes running aggregates per file over a table with ``file_path`` and ``line_no``.

    No task sorts more than ``chunk_lines`` lines of one file. ``None`` means that no file is long
    enough to need chunking, which avoids a second pass over the lines.
    """

    chunk_lines: int | None

    @classmethod
    def of(cls, lines: DataFrame) -> "LineOrder":
        """Enable chunking if the longest file needs it. Parquet statistics usually avoid a scan."""
        out_of_range_lines = lines.filter(~F.col("line_no").between(0, CHUNK_LINES))
        return cls(CHUNK_LINES if out_of_range_lines.limit(1).count() else None)

    def running(
        self,
        lines: DataFrame,
        *,
        sums: Mapping[str, Column] | None = None,
        latest: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running ``sums`` and forward-filled ``latest`` values, both including the current line."""
        sums, latest = sums or {}, latest or {}

        def aggregate_over(window: WindowSpec) -> dict[str, Column]:
            return {
                **{name: F.sum(name).over(window) for name in sums},
                **{
                    name: F.last(name, ignorenulls=True).over(window) for name in latest
                },
            }

        def build_window(
            end_offset: int, order_by: str, *partition_keys: str
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_keys).orderBy(order_by)
            return window.rowsBetween(Window.unboundedPreceding, end_offset)

        lines = lines.withColumns({**sums, **latest})
        if self.chunk_lines is None:
            return lines.withColumns(
                aggregate_over(build_window(0, "line_no", "file_path"))
            )

        lines = lines.withColumn("chunk", F.expr(f"line_no div {self.chunk_lines}"))
        chunk_aggregates = lines.groupBy("file_path", "chunk").agg(
            *(F.sum(name).alias(name) for name in sums),
            *(
                F.max_by(name, F.when(F.isnotnull(name), F.col("line_no"))).alias(name)
                for name in latest
            ),
        )
        # Seed each chunk with a row that aggregates all preceding chunks. Its null line number sorts first.
        seed_rows = chunk_aggregates.withColumns(
            aggregate_over(build_window(-1, "chunk", "file_path"))
        )
        return (
            lines.unionByName(seed_rows, allowMissingColumns=True)
            .withColumns(
                aggregate_over(build_window(0, "line_no", "file_path", "chunk"))
            )
            .filter(F.col("line_no").isNotNull())
            .drop("chunk")
        )


def _partition_offset(partitioned_df: DataFrame, value: Column) -> Column:
    """Return the sum of ``value`` over preceding partitions. Collects one total per partition to the driver."""
    totals = dict(partitioned_df.groupBy("_range").agg(F.sum(value)).collect())
    ordered_totals = (
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    )
    return F.expr(
        f"{array_sql(list(accumulate(ordered_totals, initial=0)), 'bigint')}[_range]"
    )


def sort_globally(rows: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort globally, using a salt to spread duplicate keys or rows across partitions."""
    salted_df = rows.withColumn("_tiebreak", salt(*rows.columns))
    return salted_df.orderBy(*order_by, "_tiebreak").drop("_tiebreak")


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[str | Column], name: str, start: int = 0
) -> DataFrame:
    """Sort globally and add consecutive row numbers from ``start``. Ties are broken arbitrarily."""
    partitioned_df = checkpoint(
        sort_globally(rows, order_by).select(
            "*",
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias(name),
        )
    )
    # The lower 33 bits of monotonically_increasing_id hold the row index within the partition.
    index_in_partition = F.col(name).bitwiseAND((1 << 33) - 1)
    row_number = (
        _partition_offset(partitioned_df, F.lit(1)) + index_in_partition + start
    )
    return partitioned_df.withColumn(name, row_number).drop("_range")


def with_running_total(
    rows: DataFrame, order_by: Sequence[str], value_column: str, name: str
) -> DataFrame:
    """Add an inclusive running total of an integer column. ``order_by`` must not produce ties."""
    partitioned_df = checkpoint(
        rows.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = _partition_offset(partitioned_df, F.col(value_column)) + F.sum(
        value_column
    ).over(window)
    one_range_per_task = partitioned_df.repartitionById(
        max(1, partitioned_df.rdd.getNumPartitions()), "_range"
    )
    return one_range_per_task.withColumn(name, running_total).drop("_range")


def top_k_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    name: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    Spark also applies this limit before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn(name, row_number).filter(F.col(name) <= k)
