"""Build the link graph of a web crawl from a table of ``(file_path, line_no, line)``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.parsing import matches
from millrace.operators.ordering import LineOrder

# A link ends at the next ASCII whitespace. A page header has five fields, starting with the page URL.
LINK_PATTERN = r"https?://[^\s]+"
HEADER_PATTERN = r"http[^ ]*+(?: [^ ]*+){4}"
# Placeholder source page for links that appear before a file's first header.
NO_PAGE = "NONE"

# Command for ``script_transform`` that prints each distinct link in a line and its count, tab-separated.
COUNT_LINKS_COMMAND = r"""LC_ALL=C awk '
    /https?:\/\// {
        n = split($0, tokens, /[ \t\v\f\r]+/)
        for (i = 1; i <= n; i++)
            if (match(tokens[i], /https?:\/\/./)) counts[substr(tokens[i], RSTART)]++
        for (link in counts) print link "\t" counts[link]
        split("", counts)
    }'"""


def _attribute_links_to_next_page(lines: DataFrame, line_order: LineOrder) -> DataFrame:
    """Backfill the next page by reversing each file, ordering a header just after the links on its line."""
    reversed_line_no = F.col("line_no") * -2
    links = lines.select(
        "file_path", reversed_line_no.alias("line_no"), "links", "page"
    )
    headers = lines.filter(F.col("header").isNotNull()).select(
        "file_path", (reversed_line_no + 1).alias("line_no"), "header"
    )
    links_and_headers = links.unionByName(headers, allowMissingColumns=True)
    backfilled_df = line_order.running(
        links_and_headers, latest={"next_page": F.col("header")}
    )
    return backfilled_df.withColumn("page", F.coalesce("next_page", "page"))


def page_link_counts(crawl: DataFrame, credit_next_page: bool = False) -> DataFrame:
    """Count links per source and destination page. A header's own URL counts as a link.

    A line belongs to the page of the most recent header in its file. ``credit_next_page`` instead
    attributes its links to the next page, if there is one, for compatibility with legacy link tables.
    Totals per destination are the same either way.
    """
    line = F.col("line")
    line_order = LineOrder.of(crawl)
    extracted_df = crawl.filter(line.contains("http")).select(
        "file_path",
        "line_no",
        F.when(matches(line, HEADER_PATTERN), F.substring_index(line, " ", 1)).alias(
            "header"
        ),
        F.regexp_extract_all(line, F.lit(LINK_PATTERN), 0).alias("links"),
    )
    lines = line_order.running(extracted_df, latest={"page": F.col("header")})
    if credit_next_page:
        lines = _attribute_links_to_next_page(lines, line_order)
    return (
        lines.select(
            F.coalesce("page", F.lit(NO_PAGE)).alias("source_page"),
            # A plain explode would add a filter that evaluates the regex two more times per line.
            F.explode_outer("links").alias("dest_page"),
        )
        .filter(F.col("dest_page").isNotNull())
        .groupBy("source_page", "dest_page")
        .agg(F.count("*").alias("link_count"))
    )


def inlink_totals(link_counts: DataFrame) -> DataFrame:
    """Sum the per-page link counts into total inbound links per destination."""
    return link_counts.groupBy("dest_page").agg(
        F.sum("link_count").alias("total_count")
    )
