"""Scans, aggregations and joins over the page table ``rankings`` and the visit table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from millrace.functions.parsing import to_date
from millrace.operators.joins import lookup_join, size_aware_lookup_join
from millrace.operators.ordering import top_k_per_group


def pages_above_rank(rankings: DataFrame, min_rank: int) -> DataFrame:
    """Return the pages whose rank is strictly greater than ``min_rank``."""
    return rankings.filter(F.col("page_rank") > min_rank).select(
        "page_url", "page_rank"
    )


def revenue_by_prefix(
    visits: DataFrame,
    prefix_length: int,
    ip_column: str = "source_ip",
    revenue_column: str = "ad_revenue",
) -> DataFrame:
    """Sum revenue by the first ``prefix_length`` characters (not octets) of the IP address."""
    prefix = F.substring(ip_column, 1, prefix_length).alias("ip_prefix")
    return visits.groupBy(prefix).agg(F.sum(revenue_column).alias("total_revenue"))


def _in_date_range(start: str, end: str, inclusive: bool) -> Column:
    visit_date = F.col("visit_date")
    return (
        visit_date.between(start, end)
        if inclusive
        else (visit_date > start) & (visit_date < end)
    )


def filter_visits_by_date(
    visits: DataFrame, start: str, end: str, inclusive: bool = False
) -> DataFrame:
    """Return the visits between two ISO dates.

    By default both bounds are exclusive and dates, even malformed ones, are compared as strings. With
    ``inclusive``, both bounds are included and only valid calendar dates are kept. In both cases the
    range predicate is pushed down to the file scan.
    """
    in_range_df = visits.filter(_in_date_range(start, end, inclusive))
    if not inclusive or isinstance(visits.schema["visit_date"].dataType, DateType):
        return in_range_df
    return in_range_df.filter(to_date(F.col("visit_date")).isNotNull())


def top_revenue_visitors(
    rankings: DataFrame,
    visits: DataFrame,
    periods: Mapping[str, tuple[str, str]],
    inclusive: bool = False,
    k: int = 1,
) -> DataFrame:
    """Return the top ``k`` visitors per ``period`` by revenue on ranked pages, with their average page rank.

    NaN revenue ranks highest and null lowest, and ties are broken by ascending ``source_ip``. A visit
    counts once per matching row in ``rankings``. Rankings are pre-aggregated per page to avoid join
    fan-out when a page has many rows in both tables. All periods share one scan and one join.
    """
    page_stats = rankings.groupBy(F.col("page_url").alias("dest_url")).agg(
        F.count("*").alias("n_listings"),
        F.count("page_rank").cast("double").alias("n_ranks"),
        F.sum("page_rank").cast("double").alias("rank_sum"),
    )
    starts, ends = zip(*periods.values())
    filtered_visits = filter_visits_by_date(visits, min(starts), max(ends), inclusive)
    period_labels = (
        F.when(_in_date_range(*period, inclusive), name)
        for name, period in periods.items()
    )
    visitor_stats = (
        lookup_join(filtered_visits, page_stats, ["dest_url"])
        .withColumn("period", F.explode(F.array(*period_labels)))
        .filter(F.isnotnull("period"))
        .groupBy("period", "source_ip")
        .agg(
            F.sum(F.col("ad_revenue") * F.col("n_listings")).alias("total_revenue"),
            F.try_divide(F.sum("rank_sum"), F.sum("n_ranks")).alias("avg_page_rank"),
        )
    )
    order_by = [F.desc_nulls_last("total_revenue"), F.asc_nulls_last("source_ip")]
    return top_k_per_group(visitor_stats, ["period"], order_by, k, "place").drop(
        "place"
    )


def filter_visits_by_pages(visits: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the visits to any of the given pages, preserving duplicates in ``visits``."""
    urls = pages.select(F.col("page_url").alias("dest_url")).distinct()
    return size_aware_lookup_join(visits, urls, ["dest_url"], "left_semi").select(
        *visits.columns
    )


def with_page_details(visits: DataFrame, pages: DataFrame) -> DataFrame:
    """Enrich each visit with the rank and average duration of its page's top-ranked row, or nulls if unmatched."""
    top_ranked = pages.groupBy(F.col("page_url").alias("dest_url")).agg(
        F.max(F.struct("page_rank", "avg_duration")).alias("listing")
    )
    enriched_df = size_aware_lookup_join(
        visits, top_ranked.select("dest_url", "listing.*"), ["dest_url"], "left"
    )
    return enriched_df.select(*visits.columns, "page_rank", "avg_duration")
