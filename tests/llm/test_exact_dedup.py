import pytest

from millrace.llm import jobs, jobs_sql
from millrace.llm.exact_dedup import find_exact_duplicates, fingerprint_candidates
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCS, documents, write_corpus
from tests.support import assert_matches_sql, assert_rows_equal, get_executed_plan

SIMILAR_TEXTS = ["Straße É", "STRAßE É", "straße é", "abc", "ABC", "abd", "abc "]
SIMILAR_TEXTS += [LONG_TEXT.upper(), LONG_TEXT[:-1] + "?"]


def test_job_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.exact_dedup(spark, sample_dir), jobs_sql.EXACT_DUPLICATES_SQL, sample_dir
    )


def test_edge_case_rows_match_sql_without_python_udfs(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[*EDGE_CASE_DOCS, *enumerate(SIMILAR_TEXTS)]
    )
    result = jobs.exact_dedup(spark, corpus_dir)
    assert_matches_sql(result, jobs_sql.EXACT_DUPLICATES_SQL, corpus_dir)
    assert "Python" not in get_executed_plan(result)


def test_only_texts_that_share_length_and_prefix_are_hashed(spark):
    docs = documents(
        spark,
        enumerate(
            ["a length of its own", "same start 1", "SAME start 2", "other length"]
        ),
    )
    hashed = fingerprint_candidates(docs, prefix_chars=6).filter(
        "fingerprint IS NOT NULL"
    )
    assert_rows_equal(hashed.select("doc_id"), [(1,), (2,)])


@pytest.mark.parametrize("settings", [{}, {"prefix_chars": 1, "sieve_words": 1}])
def test_skewed_group_and_column_name_collisions(spark, settings):
    rows = [(n, "copy" if n % 3 == 0 else f"text {n}") for n in range(3000)]
    result = find_exact_duplicates(
        documents(spark, rows, "key", "kept", "row"), ["key", "kept"], **settings
    )
    expected = [
        (n, 2997, 1000, n == 2997) if n % 3 == 0 else (n, n, 1, True)
        for n in range(3000)
    ]
    assert_rows_equal(result, [(*row, "extra") for row in expected])


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
