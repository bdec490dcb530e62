"""Helpers for building small test tables and comparing results against DuckDB."""

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.plans.examples_sql import FINITE_POINTS
from millrace.sources.tables import SCHEMAS


def make_arrow_table(name: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build the named input table from tuples or dicts, filling missing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(directory: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), directory / f"{name}.parquet")
    return str(directory)


def to_line_rows(files: Mapping[str, Sequence[str]]) -> list[tuple[str, int, str]]:
    """Return (path, line number, line) rows, deliberately in reverse order."""
    return [
        (path, n, line)
        for path, lines in files.items()
        for n, line in enumerate(lines, 1)
    ][::-1]


def write_text_files(directory: Path, files: Mapping[str, Sequence[str]]) -> str:
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


@cache
def run_side_by_side(
    action: Callable, items: tuple, *arguments: object
) -> dict[object, Future]:
    """Run ``action(item, *arguments)`` concurrently for all items, caching the futures across tests.

    Jobs on small tables are dominated by single-threaded query planning, so this is several times
    faster than running them sequentially.
    """
    with ThreadPoolExecutor(6) as pool:
        return {item: pool.submit(action, item, *arguments) for item in items}


def _collect(job: Callable, spark: SparkSession, data_dir: str) -> pa.Table:
    return job(spark, data_dir).toArrow()


def get_job_result(
    spark: SparkSession, job: Callable, data_dir: str, among: Iterable[Callable]
) -> pa.Table:
    return run_side_by_side(_collect, tuple(among), spark, data_dir)[job].result()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return pa.table(connection.sql(sql))


def _sort_key(row: tuple) -> tuple:
    """Order by non-float fields first so rounding errors do not make two results sort differently."""
    exact_fields = [repr(value) for value in row if not isinstance(value, float)]
    return exact_fields, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring row order and comparing doubles within a tolerance."""
    actual_rows = to_sorted_rows(result)
    expected_rows = sorted(expected, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert result.schema.names == expected.schema.names
    assert_rows_equal(result, to_sorted_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def read_report(directory: Path, name: str) -> dict:
    return json.loads((directory / f"{name}.json").read_text())


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_finite_examples(
    data_dir: str, condition: str = "true"
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the points with finite features and their feature matrix.

    Rows are filtered by the SQL predicate ``condition`` and ordered by ``point_id``.
    """
    points = run_sql(
        f"FROM ({FINITE_POINTS}) WHERE {condition} ORDER BY point_id", data_dir
    ).to_pandas()
    return points, np.stack(points.features)
