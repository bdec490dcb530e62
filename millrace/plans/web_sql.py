"""DuckDB reference queries for the web analytics jobs."""

from millrace.plans.parsing_sql import finite_decimal, integer


def _text_field_sql(position: int) -> str:
    return rf"nullif(fields[{position}], '\N')"


def _split_fields_sql(directory: str) -> str:
    return f"(SELECT *, split(line, ',') AS fields FROM import_lines WHERE file_path LIKE '{directory}/%')"


TYPED_RANKINGS = f"""
SELECT file_path, line_no, {_text_field_sql(1)} AS page_url, {integer("fields[2]")} AS page_rank,
       {integer("fields[3]")} AS avg_duration
FROM {_split_fields_sql("rankings")}
"""

TYPED_VISITS = f"""
SELECT file_path, line_no, {_text_field_sql(1)} AS source_ip, {_text_field_sql(2)} AS dest_url, {_text_field_sql(3)} AS visit_date,
       {finite_decimal("fields[4]")} AS ad_revenue, {_text_field_sql(5)} AS user_agent,
       {_text_field_sql(6)} AS country_code, {_text_field_sql(7)} AS language_code, {_text_field_sql(8)} AS search_word,
       {integer("fields[9]")} AS duration
FROM {_split_fields_sql("uservisits")}
"""

PAGES_ABOVE_RANK = """
SELECT variant, page_url, page_rank
FROM rankings JOIN (VALUES ('1a', 1000), ('1b', 100), ('1c', 10)) AS v(variant, threshold)
  ON page_rank > threshold
"""

REVENUE_BY_PREFIX = """
SELECT variant, left(source_ip, width) AS ip_prefix, sum(ad_revenue) AS total_revenue
FROM uservisits, (VALUES ('2a', 8), ('2b', 10), ('2c', 12)) AS v(variant, width)
GROUP BY ALL
"""

APPENDED_REVENUES = f"""
SELECT ip_prefix AS source_ip, total_revenue AS ad_revenue FROM ({REVENUE_BY_PREFIX})
"""


def _top_visitors_sql(date_predicate: str) -> str:
    return f"""
SELECT * FROM (
    SELECT variant, source_ip, sum(ad_revenue) AS total_revenue, avg(page_rank) AS avg_page_rank
    FROM uservisits JOIN rankings ON page_url = dest_url
    JOIN (VALUES ('3a', '1980-04-01'), ('3b', '1983-01-01'), ('3c', '2010-01-01'))
      AS v(variant, last_day) ON {date_predicate}
    GROUP BY ALL)
QUALIFY row_number() OVER (
    PARTITION BY variant ORDER BY total_revenue DESC NULLS LAST, source_ip NULLS LAST) = 1
"""


TOP_VISITORS = _top_visitors_sql("visit_date > '1980-01-01' AND visit_date < last_day")

TOP_VISITORS_BY_CALENDAR = _top_visitors_sql(
    "try_cast(visit_date AS DATE)::VARCHAR = visit_date "
    "AND try_cast(visit_date AS DATE) BETWEEN DATE '1980-01-01' AND last_day::DATE"
)

_LINKS = r"unnest(regexp_extract_all(line, 'https?://[^ \t\n\v\f\r]+'))"


def _link_counts_sql(source_page_sql: str) -> str:
    return f"""
WITH marked AS (
    SELECT *, CASE WHEN line LIKE 'http%' AND len(split(line, ' ')) = 5 THEN split(line, ' ')[1] END AS header
    FROM crawl
), carried AS (
    SELECT line, last_value(header IGNORE NULLS) OVER in_file AS own_page,
           lead(header IGNORE NULLS) OVER in_file AS next_page
    FROM marked WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no)
)
SELECT source_page, dest_page, count(*) AS link_count
FROM (SELECT coalesce({source_page_sql}, 'NONE') AS source_page, {_LINKS} AS dest_page FROM carried)
GROUP BY ALL
"""


PAGE_LINK_COUNTS = _link_counts_sql("own_page")

SHIFTED_LINK_COUNTS = _link_counts_sql("next_page, own_page")

INLINK_TOTALS = f"""
SELECT dest_page, count(*) AS total_count FROM (SELECT {_LINKS} AS dest_page FROM crawl) GROUP BY ALL
"""

LINK_COUNTS_PER_LINE = f"""
SELECT dest_page, count(*)::VARCHAR AS link_count
FROM (SELECT file_path, line_no, {_LINKS} AS dest_page FROM crawl)
GROUP BY file_path, line_no, dest_page
"""

VISITS_IN_PERIOD = """
SELECT source_ip, dest_url, visit_date, ad_revenue FROM uservisits
WHERE try_cast(visit_date AS DATE)::VARCHAR = visit_date
  AND try_cast(visit_date AS DATE) BETWEEN DATE '1980-01-01' AND DATE '2010-01-01'
"""

VISITS_TO_TOP_PAGES = """
SELECT source_ip, dest_url, visit_date, ad_revenue FROM uservisits
WHERE dest_url IN (SELECT page_url FROM rankings WHERE page_rank > 1000)
"""

VISITS_WITH_PAGE_DETAILS = """
SELECT source_ip, dest_url, visit_date, ad_revenue, page_rank, avg_duration
FROM uservisits LEFT JOIN (
    SELECT * FROM rankings WHERE page_rank > 1000
    QUALIFY row_number() OVER (
        PARTITION BY page_url ORDER BY page_rank DESC, avg_duration DESC NULLS LAST) = 1
) ON page_url = dest_url
"""

SUITE_RESULT_SIZES = f"""
WITH rankings AS ({TYPED_RANKINGS}), uservisits AS ({TYPED_VISITS}), results AS (
    SELECT variant, page_rank::DOUBLE AS amount FROM ({PAGES_ABOVE_RANK})
    UNION ALL SELECT variant, total_revenue FROM ({REVENUE_BY_PREFIX})
    UNION ALL SELECT variant, total_revenue FROM ({TOP_VISITORS})
    UNION ALL SELECT '4', total_count FROM ({INLINK_TOTALS})
)
SELECT name AS variant, in_memory, count(results.variant) AS result_rows, sum(amount) AS result_total
FROM unnest(['1a', '1b', '1c', '2a', '2b', '2c', '3a', '3b', '3c', '4']) AS queries(name)
CROSS JOIN unnest([false, true]) AS modes(in_memory)
LEFT JOIN results ON results.variant = name
GROUP BY name, in_memory
"""
