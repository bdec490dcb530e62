import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import jobs
from millrace.llm.batches import lengths_to_offsets
from millrace.llm.language import fit_languages, identify_languages
from millrace.llm.suffix_automaton import CHUNK_BYTES, CrossParser, build_automaton
from millrace.session import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_DOCS, SYLLABLES, documents, generate_text
from tests.support import read_table_rows

LABELLED_TEXTS = [
    (generate_text(60, seed, language), language)
    for language in SYLLABLES
    for seed in range(30)
]
SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"abc\xff")).map(bytes)


@pytest.fixture(scope="module")
def languages(spark):
    rows = [*LABELLED_TEXTS, (None, "northern"), ("no label", None), ("123", "digits")]
    return fit_languages(
        create_small_dataframe(spark, rows, "text string, lang string")
    )


def count_phrases(text: bytes, reference: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while (
            end < len(text) and end % CHUNK_BYTES and text[start : end + 1] in reference
        ):
            end += 1
        count, start = count + 1, end
    return count


@settings(deadline=None, max_examples=50)
@given(
    st.lists(SMALL_ALPHABET_BYTES.filter(len), min_size=1, max_size=3),
    st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=5),
)
def test_cross_parse_matches_substring_search(references, texts):
    texts = [*texts, texts[0] * 150, b"?" + references[0]]
    parser = CrossParser([build_automaton(reference) for reference in references])
    counts = parser.count_phrases(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets(list(map(len, texts))),
    )
    assert counts.tolist() == [
        [count_phrases(text, reference) for reference in references] for text in texts
    ]


def test_prediction_uses_full_text_and_noise_scores_low(spark, languages):
    assert [language.label for language in languages] == sorted(SYLLABLES)
    texts = [generate_text(20, 99, language) for language in SYLLABLES]
    texts += [
        f"{generate_text(2000, 98, 'northern')} {generate_text(6000, 98, 'southern')}",
        "xqzvk jjfpm 你好世界 bxkqz" * 5,
    ]
    rows = sorted(
        identify_languages(documents(spark, enumerate(texts)), languages).collect()
    )
    assert [row.lang_pred for row in rows[:4]] == [*SYLLABLES, "southern"]
    assert all(0.9 < row.score <= 1 for row in rows[:4]) and 0 <= rows[4].score < 0.1


def test_sample_is_bounded_and_ignores_order_and_duplicates(spark):
    def fit(rows):
        return fit_languages(
            create_small_dataframe(spark, rows, "text string, lang string"),
            sample_rows=5,
            passage_chars=40,
        )

    for baseline, with_duplicates in zip(
        fit(LABELLED_TEXTS),
        fit(LABELLED_TEXTS[::-1] + LABELLED_TEXTS[:1] * 500),
        strict=True,
    ):
        assert baseline.reference_bytes <= 5 * 2 * 41
        assert np.array_equal(baseline.automaton, with_duplicates.automaton)


def test_ties_are_broken_by_label_order(spark):
    tied_languages = fit_languages(
        create_small_dataframe(
            spark,
            [("same words", "b"), ("same words", "a")],
            "text string, lang string",
        )
    )
    row = identify_languages(
        documents(spark, [(1, "same words")]), tied_languages
    ).first()
    assert (row.lang_pred, round(row.score, 1)) == ("a", 0.5)


def test_edge_case_rows_and_column_name_collisions(spark, languages):
    docs = documents(spark, EDGE_CASE_DOCS, "score", "annotation", "a.b")
    result = identify_languages(docs, languages)
    assert result.columns == [*docs.columns, "lang_pred"]
    rows = result.collect()
    assert len(rows) == len(EDGE_CASE_DOCS)
    for row in rows:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= (row.lang_pred != "und") and row.annotation == "extra"


def test_empty_tables(spark, languages):
    assert identify_languages(documents(spark, []), languages).collect() == []
    no_languages = fit_languages(documents(spark, [], "lang"))
    assert identify_languages(
        documents(spark, [(1, "text")]), no_languages
    ).collect() == [(1, "text", "und", 0.0)]


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    held_out = [
        row for row in jobs.language_id(spark, sample_dir).collect() if row.held_out
    ]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97
