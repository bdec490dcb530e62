from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import jobs
from millrace.llm.pii import find_personal_data, apply_redactions
from millrace.llm.tables import read_table
from millrace.llm.token_counts import (
    EDITS_SCHEMA,
    IncrementalTokenCounter,
    count_tokens,
)
from millrace.session import create_small_dataframe
from millrace.storage.scratch import stored
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_DOCS, documents
from tests.support import assert_rows_equal

FRAGMENTS = ["a", "ll", "l", "'", " ", "  ", "\n", "7", "é", " word", "!"]
SNIPPETS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


@settings(deadline=None, max_examples=500)
@given(
    SNIPPETS,
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 12), SNIPPETS), max_size=6),
    st.integers(1, 4),
)
def test_incremental_counts_match_full_reencoding(tokenizer, text, edits, leaf_size):
    counter = IncrementalTokenCounter(
        lambda pre_token: len(tokenizer.encode_ordinary(pre_token)), leaf_size
    )
    tree = counter.build(text)
    for start, length, replacement in edits:
        expected = text[:start] + replacement + text[start + length :]
        text, tree, _ = counter.edit(text, tree, start, start + length, replacement)
        assert (text, tree.chars[1], tree.tokens[1]) == (
            expected,
            len(text),
            len(tokenizer.encode_ordinary(text)),
        )


def test_stored_tree_limits_reencoding_to_edited_region(spark, ranks, tokenizer):
    stored_counts = stored(count_tokens(documents(spark, [(1, LONG_TEXT)]), ranks))
    edits = F.expr("array(struct(900000, 900010, ' 123 new words'))")
    row = count_tokens(stored_counts, ranks, edits, F.col("tree")).first()
    assert row.text == LONG_TEXT[:900_000] + " 123 new words" + LONG_TEXT[900_010:]
    assert row.n_tokens == len(tokenizer.encode_ordinary(row.text))
    assert 0 < row.reencoded_chars < 500

    zeroed_tree = F.col("tree").withField(
        "tokens", F.transform("tree.tokens", lambda count: count * 0)
    )
    assert count_tokens(stored_counts, ranks, edits, zeroed_tree).first().n_tokens < 200


def test_null_and_out_of_range_edits(spark, ranks):
    edits = [None, (None, 2, "x"), (0, 4, None), (99, 120, " end"), (-5, -9, "new ")]
    docs = create_small_dataframe(
        spark,
        [("one two", edits), (None, [(0, 0, "a")]), ("b", None)],
        f"text string, edits {EDITS_SCHEMA}",
    )
    result = count_tokens(docs, ranks, F.col("edits")).select(
        "text", "n_tokens_before", "n_tokens"
    )
    assert_rows_equal(result, [("new two end", 2, 3), ("a", 0, 1), ("b", 1, 1)])


def test_edge_case_rows_and_column_name_collisions(spark, ranks, tokenizer):
    result = count_tokens(
        documents(spark, EDGE_CASE_DOCS, "tree", "edits", "n_tokens"), ranks
    )
    expected = [
        (doc_id, len(tokenizer.encode_ordinary(text or "")), "extra")
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_rows_equal(result.select("doc_id", "n_tokens", "edits"), expected)


def test_empty_table(spark, ranks):
    assert count_tokens(documents(spark, []), ranks).collect() == []


def test_job_counts_before_and_after_redaction(spark, sample_dir, tokenizer):
    docs = find_personal_data(read_table(spark, sample_dir, "documents"))
    texts = docs.select(
        "doc_id", "text", apply_redactions(F.col("text"), F.col("redactions"))
    ).collect()
    assert any(before != after for _, before, after in texts)
    expected = [
        (doc_id, *(len(tokenizer.encode_ordinary(text)) for text in versions))
        for doc_id, *versions in texts
    ]
    assert_rows_equal(
        jobs.token_counts(spark, sample_dir).select(
            "doc_id", "n_tokens", "n_tokens_edited"
        ),
        expected,
    )
