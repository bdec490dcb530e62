"""Web analytics jobs: load pages and visits, then scan, aggregate, join and extract links."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import links, web
from millrace.operators.external import script_transform
from millrace.operators.joins import union_all
from millrace.options import require_choice
from millrace.session import run_concurrently
from millrace.sources.delimited import parse_delimited
from millrace.sources.lines import in_folder
from millrace.sources.tables import SCHEMAS, read_table
from millrace.storage.scratch import checkpoint
from millrace.storage.warehouse import Warehouse

# The named variants of the scan, aggregation and join queries, and the name of the link query.
RANK_THRESHOLDS = {"1a": 1000, "1b": 100, "1c": 10}
PREFIX_LENGTHS = {"2a": 8, "2b": 10, "2c": 12}
PERIODS = {
    "3a": ("1980-01-01", "1980-04-01"),
    "3b": ("1980-01-01", "1983-01-01"),
    "3c": ("1980-01-01", "2010-01-01"),
}
LINK_QUERY = "4"

TOP_PAGE_RANK_THRESHOLD = 1000
_VISIT_COLUMNS = ("source_ip", "dest_url", "visit_date", "ad_revenue")


def resolve_variants(
    names: str | Sequence[str] | None, supported: Sequence[str]
) -> list[str]:
    """Validate and deduplicate one or more variant names, defaulting to all supported variants."""
    selected = (
        [names] if isinstance(names, str) else list(dict.fromkeys(names or supported))
    )
    for name in selected:
        require_choice("query", name, supported)
    return selected


def _union_variants(results: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(variant).alias("variant"), "*")
        for variant, df in results.items()
    )


def _write_variants(
    warehouse: Warehouse,
    variants: Sequence[str],
    build_query: Callable[[str], DataFrame],
    suffix: str = "",
) -> dict[str, DataFrame]:
    writes = (
        partial(warehouse.replace, f"result_{v}{suffix}", build_query(v))
        for v in variants
    )
    return dict(zip(variants, run_concurrently(warehouse.spark, writes)))


def load_table(warehouse: Warehouse, lines: DataFrame, name: str) -> DataFrame:
    """Parse the comma-delimited files under ``<name>/`` and overwrite the table with the typed rows."""
    return warehouse.replace(
        name, parse_delimited(lines.filter(in_folder(name)), SCHEMAS[name])
    )


def load_rankings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw page files into a typed table. Malformed fields become null; no rows are dropped."""
    lines = read_table(spark, data_dir, "import_lines")
    return load_table(Warehouse(spark, output_dir), lines, "rankings")


def load_uservisits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw visit files into a typed table. Malformed fields become null; no rows are dropped."""
    lines = read_table(spark, data_dir, "import_lines")
    return load_table(Warehouse(spark, output_dir), lines, "uservisits")


def pages_above_rank(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variants: str | Sequence[str] | None = None,
) -> DataFrame:
    """Write pages with ``page_rank`` above 1000 (1a), 100 (1b) and 10 (1c) to one table per variant.

    Only the least selective variant scans ``rankings``; the others filter its result.
    """
    warehouse = Warehouse(spark, output_dir)
    base_variant, *derived_variants = sorted(
        resolve_variants(variants, RANK_THRESHOLDS), key=RANK_THRESHOLDS.get
    )
    pages = web.pages_above_rank(
        read_table(spark, data_dir, "rankings"), RANK_THRESHOLDS[base_variant]
    )
    pages = warehouse.replace(f"result_{base_variant}", pages)
    derived_results = _write_variants(
        warehouse,
        derived_variants,
        lambda variant: web.pages_above_rank(pages, RANK_THRESHOLDS[variant]),
    )
    return _union_variants({base_variant: pages, **derived_results})


def revenue_by_ip_prefix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variants: str | Sequence[str] | None = None,
) -> DataFrame:
    """Sum ad revenue by source IP prefix of 8 (2a), 10 (2b) and 12 (2c) characters.

    Only the variant with the longest prefix scans ``uservisits``; the others roll up its totals.
    """
    warehouse = Warehouse(spark, output_dir)
    *derived_variants, base_variant = sorted(
        resolve_variants(variants, PREFIX_LENGTHS), key=PREFIX_LENGTHS.get
    )
    totals = web.revenue_by_prefix(
        read_table(spark, data_dir, "uservisits"), PREFIX_LENGTHS[base_variant]
    )
    totals = warehouse.replace(f"result_{base_variant}", totals)
    rollups = _write_variants(
        warehouse,
        derived_variants,
        lambda variant: web.revenue_by_prefix(
            totals, PREFIX_LENGTHS[variant], *totals.columns
        ),
    )
    return _union_variants({base_variant: totals, **rollups})


def visits_in_period(
    spark: SparkSession,
    data_dir: str,
    start: str = "1980-01-01",
    end: str = "2010-01-01",
    inclusive: bool = True,
) -> DataFrame:
    """Return the source IP, URL, date and ad revenue of the visits in a date range."""
    visits = read_table(spark, data_dir, "uservisits").select(*_VISIT_COLUMNS)
    return web.filter_visits_by_date(visits, start, end, inclusive)


def top_revenue_visitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variants: str | Sequence[str] | None = None,
    inclusive: bool = False,
) -> DataFrame:
    """Find the top visitor by revenue from January 1980 to April 1980 (3a), 1983 (3b) and 2010 (3c)."""
    periods = {
        variant: PERIODS[variant] for variant in resolve_variants(variants, PERIODS)
    }
    rankings, visits = (
        read_table(spark, data_dir, name) for name in ("rankings", "uservisits")
    )
    top_visitors = checkpoint(
        web.top_revenue_visitors(rankings, visits, periods, inclusive)
    )
    results = _write_variants(
        Warehouse(spark, output_dir),
        list(periods),
        lambda variant: top_visitors.filter(F.col("period") == variant).drop("period"),
        suffix="_inclusive" if inclusive else "",
    )
    return _union_variants(results)


def top_revenue_visitor_inclusive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    variants: str | Sequence[str] | None = None,
) -> DataFrame:
    """Find the top visitor by revenue per period, using only valid dates and inclusive bounds."""
    return top_revenue_visitor(spark, data_dir, output_dir, variants, inclusive=True)


def page_link_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the crawl's link graph as link counts per source and destination page."""
    counts = links.page_link_counts(read_table(spark, data_dir, "crawl"))
    return Warehouse(spark, output_dir).replace("page_link_counts", counts)


def page_link_counts_shifted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the link graph with links attributed to the next page, for comparison with tables built that way."""
    counts = links.page_link_counts(
        read_table(spark, data_dir, "crawl"), credit_next_page=True
    )
    return Warehouse(spark, output_dir).replace("page_link_counts_shifted", counts)


def write_link_tables(
    warehouse: Warehouse, crawl: DataFrame, suffix: str = ""
) -> DataFrame:
    """Overwrite the per-page link counts and inlink totals tables, and return the totals."""
    counts = warehouse.replace(
        f"page_link_counts{suffix}", links.page_link_counts(crawl)
    )
    return warehouse.replace(
        f"result_{LINK_QUERY}{suffix}", links.inlink_totals(counts)
    )


def inlink_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the inbound links to each destination page in the crawl (query 4)."""
    return write_link_tables(
        Warehouse(spark, output_dir), read_table(spark, data_dir, "crawl")
    )


def script_transform_links(
    spark: SparkSession,
    data_dir: str,
    command: str = links.COUNT_LINKS_COMMAND,
    output_columns: Sequence[str] = ("dest_page", "link_count"),
) -> DataFrame:
    """Pipe every crawl line through a shell command. The default command counts links per line."""
    lines = read_table(spark, data_dir, "crawl").select("line")
    return script_transform(lines, command, output_columns)


def append_query_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a single result table and append the revenue totals for each IP prefix length."""
    warehouse = Warehouse(spark, output_dir)
    table = "revenue_results"
    schema = "source_ip string, ad_revenue double"
    warehouse.declare(table, schema)
    visits = read_table(spark, data_dir, "uservisits")
    base_totals = checkpoint(
        web.revenue_by_prefix(visits, max(PREFIX_LENGTHS.values()))
    )
    for length in PREFIX_LENGTHS.values():
        warehouse.append(
            table, web.revenue_by_prefix(base_totals, length, *base_totals.columns)
        )
    return warehouse.read(table, schema)


def _read_visits_and_top_pages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    visits = read_table(spark, data_dir, "uservisits").select(*_VISIT_COLUMNS)
    return visits, read_table(spark, data_dir, "rankings").filter(
        F.col("page_rank") > TOP_PAGE_RANK_THRESHOLD
    )


def visits_to_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits to pages with ``page_rank`` above 1000."""
    return web.filter_visits_by_pages(*_read_visits_and_top_pages(spark, data_dir))


def visits_with_page_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join visits to pages with ``page_rank`` above 1000, adding the rank and average duration."""
    return web.with_page_details(*_read_visits_and_top_pages(spark, data_dir))
