import math
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from millrace.operators import links, ordering
from millrace.operators.external import script_transform
from millrace.operators.web import top_revenue_visitors, filter_visits_by_date
from millrace.plans import web, web_sql
from millrace.plans.web_suite import web_queries_from_files, web_query_suite
from millrace.session import create_small_dataframe
from millrace.sources.tables import LINES_SCHEMA, read_table
from millrace.storage.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_executed_plan,
    to_line_rows,
    get_job_result,
    to_sorted_rows,
    write_text_files,
)

JOBS = {
    web.load_rankings: web_sql.TYPED_RANKINGS,
    web.load_uservisits: web_sql.TYPED_VISITS,
    web.pages_above_rank: web_sql.PAGES_ABOVE_RANK,
    web.revenue_by_ip_prefix: web_sql.REVENUE_BY_PREFIX,
    web.top_revenue_visitor: web_sql.TOP_VISITORS,
    web.top_revenue_visitor_inclusive: web_sql.TOP_VISITORS_BY_CALENDAR,
    web.page_link_counts: web_sql.PAGE_LINK_COUNTS,
    web.page_link_counts_shifted: web_sql.SHIFTED_LINK_COUNTS,
    web.visits_in_period: web_sql.VISITS_IN_PERIOD,
    web.inlink_totals: web_sql.INLINK_TOTALS,
    web.script_transform_links: web_sql.LINK_COUNTS_PER_LINE,
    web.append_query_results: web_sql.APPENDED_REVENUES,
    web.visits_to_top_pages: web_sql.VISITS_TO_TOP_PAGES,
    web.visits_with_page_details: web_sql.VISITS_WITH_PAGE_DETAILS,
    web_query_suite: web_sql.SUITE_RESULT_SIZES,
}


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(
        get_job_result(spark, job, data_dir, among=JOBS), JOBS[job], data_dir
    )


def test_variant_overwrites_only_its_own_table(spark, odd_dir, empty_dir, tmp_path):
    web.pages_above_rank(spark, odd_dir, str(tmp_path))
    assert web.pages_above_rank(
        spark, empty_dir, str(tmp_path), variants="1a"
    ).isEmpty()
    warehouse = Warehouse(spark, str(tmp_path))
    assert [warehouse.read(name).count() for name in ("result_1a", "result_1c")] == [
        0,
        8,
    ]


@pytest.mark.parametrize(
    "job", [web.pages_above_rank, web.top_revenue_visitor, web_query_suite]
)
def test_unknown_variant_is_rejected(spark, odd_dir, job):
    with pytest.raises(ValueError, match="unknown query '9z'"):
        job(spark, odd_dir, variants="9z")


def test_suite_can_reuse_loaded_tables_and_register_them_in_catalog(
    spark, odd_dir, empty_dir, tmp_path
):
    options = {"output_dir": str(tmp_path), "variants": "1a", "modes": ["in_memory"]}
    initial_rows = to_sorted_rows(
        web_query_suite(spark, odd_dir, database="shop", **options)
    )
    assert initial_rows == [("1a", True, 1, 2000.0)]
    assert spark.sql("SELECT max(page_rank) FROM shop.rankings").first()[0] == 2000
    assert_rows_equal(
        web_query_suite(spark, empty_dir, skip_loaded=True, **options), initial_rows
    )
    assert_rows_equal(
        web_query_suite(spark, empty_dir, **options), [("1a", True, 0, None)]
    )


def test_top_visitors_rank_nan_first_and_break_ties_by_source_ip(spark):
    rankings = create_small_dataframe(
        spark, [("a", 1)], "page_url string, page_rank int"
    )
    revenues = [("z", math.nan), (None, 5.0), ("b", 5.0), ("a", 5.0), ("c", None)]
    visits = create_small_dataframe(
        spark,
        [(source_ip, "a", "2000-06-01", revenue) for source_ip, revenue in revenues],
        "source_ip string, dest_url string, visit_date string, ad_revenue double",
    )
    top_visitors = top_revenue_visitors(
        rankings, visits, {"2000": ("2000-01-01", "2001-01-01")}, k=3
    )
    assert {row.source_ip for row in top_visitors.collect()} == {"z", "a", "b"}


def test_date_filter_allows_predicate_pushdown_and_column_pruning(
    spark, odd_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    visits = filter_visits_by_date(
        read_table(spark, odd_dir, "uservisits"), "1980-01-01", "1980-04-01", True
    )
    plan = get_executed_plan(visits.select("source_ip"))
    assert "LessThanOrEqual(visit_date,1980-04-01)" in plan
    assert "ReadSchema: struct<source_ip:string,visit_date:string>" in plan


@pytest.mark.parametrize(("inclusive", "days"), [(False, 1), (True, 3)])
def test_date_filter_accepts_date_type_column(spark, inclusive, days):
    visits = create_small_dataframe(
        spark, [(date(1980, 1, day),) for day in range(1, 5)], "visit_date date"
    )
    assert (
        filter_visits_by_date(visits, "1980-01-01", "1980-01-03", inclusive).count()
        == days
    )


def test_link_counts_are_unchanged_by_file_chunking(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(ordering, "CHUNK_LINES", 3)
    assert_matches_sql(
        web.page_link_counts(spark, sample_dir), web_sql.PAGE_LINK_COUNTS, sample_dir
    )


@pytest.mark.parametrize("chunk_lines", [2, 100])
def test_links_can_be_attributed_to_next_page(spark, monkeypatch, chunk_lines):
    monkeypatch.setattr(ordering, "CHUNK_LINES", chunk_lines)
    files = {
        "f": [
            "http://w",
            "http://a 1 2 3 4",
            "http://x http://x",
            "http://b 1 2 3 4",
            "http://y",
        ],
        "g": ["http://z"],
    }
    counts = links.page_link_counts(
        create_small_dataframe(spark, to_line_rows(files), LINES_SCHEMA),
        credit_next_page=True,
    )
    page_b_rows = [
        ("http://b", f"http://{dest}", n) for dest, n in zip("axby", (1, 2, 1, 1))
    ]
    assert_rows_equal(
        counts, [("http://a", "http://w", 1), ("NONE", "http://z", 1), *page_b_rows]
    )


def test_script_transform_pipes_tab_separated_rows(spark):
    df = create_small_dataframe(
        spark, [(1, "two\nlines"), (2, None)], "n int, text string"
    )
    swapped = script_transform(
        df, r"""awk -F'\t' '{ print $2 "\t" $1 }'""", ["text", "n"]
    )
    assert_rows_equal(swapped, [("two lines", "1"), (None, "2")])


def test_script_transform_raises_on_nonzero_exit(spark):
    with pytest.raises((Py4JJavaError, PySparkException), match="exited with status 3"):
        script_transform(
            spark.range(1, numPartitions=1), "cat; exit 3", ["id"]
        ).collect()


def test_join_query_runs_from_text_file_directory(spark, tmp_path):
    # Synthetic visits: only the first two fall within the date range of query 3a.
    visits = [
        "10.0.0.1,a,1980-02-01,1.5",
        "10.0.0.1,b,1980-03-01,2",
        "10.0.0.2,a,1999-01-01,9",
    ]
    input_dir = write_text_files(
        tmp_path / "in",
        {"rankings/part-0": ["a,10,1", "b,30,1"], "uservisits/part-0": visits},
    )
    assert_rows_equal(
        web_queries_from_files(spark, input_dir, str(tmp_path), "3a"),
        [("3a", False, 1, 3.5)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result_3a")), [("10.0.0.1", 3.5, 20.0)]
    )
