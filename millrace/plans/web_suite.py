"""End-to-end web workload: load the raw files, run the named queries and write their result tables."""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import web
from millrace.operators.caching import cached
from millrace.operators.joins import union_all
from millrace.options import require_choice
from millrace.plans.web import (
    LINK_QUERY,
    PERIODS,
    PREFIX_LENGTHS,
    RANK_THRESHOLDS,
    resolve_variants,
    load_table,
    write_link_tables,
)
from millrace.session import run_concurrently, create_small_dataframe
from millrace.sources.lines import in_folder, read_lines
from millrace.sources.tables import SCHEMAS, read_table
from millrace.storage.warehouse import Warehouse

MODES = ("stored", "in_memory")


class _QuerySpec(NamedTuple):
    inputs: tuple[str, ...]
    measure: str


QUERIES = {
    **dict.fromkeys(RANK_THRESHOLDS, _QuerySpec(("rankings",), "page_rank")),
    **dict.fromkeys(PREFIX_LENGTHS, _QuerySpec(("uservisits",), "total_revenue")),
    **dict.fromkeys(PERIODS, _QuerySpec(("rankings", "uservisits"), "total_revenue")),
    LINK_QUERY: _QuerySpec(("crawl",), "total_count"),
}

_QUERIED_COLUMNS = {
    "rankings": ("page_url", "page_rank"),
    "uservisits": ("source_ip", "dest_url", "visit_date", "ad_revenue"),
    "crawl": ("file_path", "line_no", "line"),
}


def load_tables(
    warehouse: Warehouse,
    delimited_lines: DataFrame,
    crawl: DataFrame,
    skip_existing: bool = False,
    names: Sequence[str] = tuple(_QUERIED_COLUMNS),
) -> None:
    """Load the rankings, uservisits and crawl tables. ``skip_existing`` skips fully written tables."""
    loaders = {
        "rankings": partial(load_table, warehouse, delimited_lines, "rankings"),
        "uservisits": partial(load_table, warehouse, delimited_lines, "uservisits"),
        "crawl": partial(warehouse.replace, "crawl", crawl),
    }
    pending_loads = (
        loaders[name] for name in names if not (skip_existing and warehouse.has(name))
    )
    run_concurrently(warehouse.spark, pending_loads)


def _run_query(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], variant: str, suffix: str
) -> DataFrame:
    if variant == LINK_QUERY:
        return write_link_tables(warehouse, tables["crawl"], suffix)
    if variant in RANK_THRESHOLDS:
        result_df = web.pages_above_rank(tables["rankings"], RANK_THRESHOLDS[variant])
    elif variant in PREFIX_LENGTHS:
        result_df = web.revenue_by_prefix(tables["uservisits"], PREFIX_LENGTHS[variant])
    else:
        period = {variant: PERIODS[variant]}
        result_df = web.top_revenue_visitors(
            tables["rankings"], tables["uservisits"], period
        ).drop("period")
    return warehouse.replace(f"result_{variant}{suffix}", result_df)


def run_queries(
    warehouse: Warehouse,
    variants: str | Sequence[str] | None = None,
    in_memory: bool = True,
) -> dict[str, DataFrame]:
    """Run queries on the loaded tables, overwrite their result tables and return them by variant.

    With ``in_memory`` (the default), the queried columns are cached first.
    """
    selected_variants = resolve_variants(variants, QUERIES)
    required_tables = {
        name for variant in selected_variants for name in QUERIES[variant].inputs
    }
    tables = {
        name: warehouse.read(name, SCHEMAS[name]).select(*_QUERIED_COLUMNS[name])
        for name in required_tables
    }
    suffix = "_in_memory" if in_memory else ""
    with ExitStack() as stack:
        if in_memory:
            cached_tables = [
                stack.enter_context(cached(table)) for table in tables.values()
            ]
            run_concurrently(warehouse.spark, (table.count for table in cached_tables))
        # Submit the link query first because it is the slowest.
        jobs = {
            v: partial(_run_query, warehouse, tables, v, suffix)
            for v in reversed(selected_variants)
        }
        return dict(zip(jobs, run_concurrently(warehouse.spark, jobs.values())))


def summarize_results(
    spark: SparkSession, results: Mapping[tuple[str, bool], DataFrame]
) -> DataFrame:
    """Return the row count and measure total of each result table, keyed by ``(variant, in_memory)``."""
    schema = "variant string, in_memory boolean, n_rows int, amount double"
    empty_result_defaults = create_small_dataframe(
        spark, [(*key, 0, None) for key in results], schema
    )
    amount_dfs = (
        df.selectExpr(
            f"'{variant}' AS variant",
            f"{in_memory} AS in_memory",
            "1 AS n_rows",
            f"double({QUERIES[variant].measure}) AS amount",
        )
        for (variant, in_memory), df in results.items()
    )
    return (
        union_all([empty_result_defaults, *amount_dfs])
        .groupBy("variant", "in_memory")
        .agg(
            F.sum("n_rows").alias("result_rows"), F.sum("amount").alias("result_total")
        )
    )


def web_query_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variants: str | Sequence[str] | None = None,
    modes: Sequence[str] = MODES,
    skip_loaded: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Load the raw files, run queries 1a to 4 on stored and cached tables, and summarize the results.

    ``skip_loaded`` reuses tables that a previous run loaded into ``output_dir``. If ``database``
    is set, the loaded tables are also registered in the catalog for ad hoc SQL queries.
    """
    selected_variants = resolve_variants(variants, QUERIES)
    for mode in modes:
        require_choice("mode", mode, MODES)
    warehouse = Warehouse(spark, output_dir)
    lines, crawl = (
        read_table(spark, data_dir, name) for name in ("import_lines", "crawl")
    )
    load_tables(warehouse, lines, crawl, skip_loaded)
    if database:
        for name in _QUERIED_COLUMNS:
            warehouse.publish(name, database)
    results = {
        (variant, in_memory): df
        for in_memory in (mode == "in_memory" for mode in modes)
        for variant, df in run_queries(warehouse, selected_variants, in_memory).items()
    }
    return summarize_results(spark, results)


def web_queries_from_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    variants: str | Sequence[str] | None = None,
    source_format: str = "text",
    in_memory: bool = False,
) -> DataFrame:
    """Load raw files from ``rankings/``, ``uservisits/`` and ``crawl/``, run queries and summarize the results.

    Only the directories read by the selected queries need to exist.
    """
    selected_variants = resolve_variants(variants, QUERIES)
    required_tables = sorted(
        {name for variant in selected_variants for name in QUERIES[variant].inputs}
    )
    warehouse = Warehouse(spark, output_dir)
    lines = read_lines(spark, source_dir, source_format, required_tables)
    load_tables(
        warehouse, lines, lines.filter(in_folder("crawl")), names=required_tables
    )
    results = run_queries(warehouse, selected_variants, in_memory)
    return summarize_results(
        spark, {(variant, in_memory): df for variant, df in results.items()}
    )
