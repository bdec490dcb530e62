import random
from itertools import combinations

import pytest

from millrace.llm import jobs
from millrace.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    flag_contaminated,
)
from millrace.session import create_small_dataframe
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    replace_words,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, read_table_rows

ITEMS_SCHEMA = "item_id long, text string"


def overlaps(text: str, item: str) -> bool:
    """Return whether at least 11 words match in any aligned 13-word window."""
    words = dict(enumerate(text.split()))
    item_words = item.split()
    for offset in range(-len(item_words), len(words)):
        match_positions = [
            i for i, word in enumerate(item_words) if words.get(i + offset) == word
        ]
        if any(
            last - first < 13
            for first, last in zip(match_positions, match_positions[10:])
        ):
            return True
    return False


def test_matching_tolerates_two_substitutions_but_not_three(spark):
    item = generate_text(13, 1)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (
            i,
            f"{generate_text(5, 2)} {replace_words(item, positions)} {generate_text(5, 3)}",
        )
        for i, positions in enumerate(substitutions)
    ]
    result = flag_contaminated(
        documents(spark, rows), create_small_dataframe(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert_rows_equal(
        result.select("doc_id", "contaminated"),
        [(i, len(positions) == 2) for i, positions in enumerate(substitutions)],
    )


@pytest.mark.parametrize("sieve_words", [1, 1 << 20])
def test_matches_brute_force_regardless_of_prefilter_size(spark, sieve_words):
    rng = random.Random(5)
    texts, items = (
        [" ".join(rng.choices("abc", k=rng.randint(11, 40))) for _ in range(n)]
        for n in (150, 6)
    )
    result = flag_contaminated(
        documents(spark, enumerate(texts)),
        create_small_dataframe(spark, enumerate(items), ITEMS_SCHEMA),
        sieve_words=sieve_words,
    )
    expected = [
        (doc_id, [n for n, item in enumerate(items) if overlaps(text, item)])
        for doc_id, text in enumerate(texts)
    ]
    assert 10 < sum(bool(item_ids) for _, item_ids in expected) < 140
    assert_rows_equal(result.select("doc_id", "overlaps.item_id"), expected)


def test_spans_normalization_short_items_and_edge_case_rows(spark):
    passage = generate_text(30, 6)
    short_item = generate_text(8, 7)
    items = [
        (1, passage),
        (2, passage),
        (3, short_item),
        (4, "too short"),
        (5, None),
        (None, LONG_TEXT[-200:]),
    ]
    rows = [
        (1, f"Three words first: «{passage.upper().replace(' ', ', ')}» — and more"),
        (2, f"{short_item} too short"),
    ]
    docs = documents(spark, rows + EDGE_CASE_DOCS, "doc", "seed", "overlaps", "a.b")
    result = flag_contaminated(docs, create_small_dataframe(spark, items, ITEMS_SCHEMA))
    assert result.columns == [*docs.columns, "contaminated"]
    assert result.filter("doc = 'extra'").count() == len(rows + EDGE_CASE_DOCS)
    overlaps_by_doc = dict(
        result.filter("contaminated").select("doc_id", "overlaps").collect()
    )
    assert overlaps_by_doc.keys() == {1, 2, 904}
    assert (
        overlaps_by_doc[1],
        overlaps_by_doc[2],
        overlaps_by_doc[904][0].end_word,
    ) == ([(1, 3, 33)], [(3, 0, 8)], 300_000)


def test_drop_contaminated_keeps_exactly_the_clean_rows(spark):
    passage = generate_text(30, 6)
    contaminated_rows = [
        (906, passage),
        (None, passage),
        *[(1, replace_words(passage, [9, 20]))] * 2,
    ]
    extra_columns = "doc", "row", "flagged", "sieve_word", "a.b"
    clean_docs = drop_contaminated(
        documents(spark, contaminated_rows + EDGE_CASE_DOCS, *extra_columns),
        create_small_dataframe(spark, [(1, passage)], ITEMS_SCHEMA),
    )
    assert clean_docs.columns == ["doc_id", "text", *extra_columns]
    assert_rows_equal(
        clean_docs, [(*row, *["extra"] * len(extra_columns)) for row in EDGE_CASE_DOCS]
    )


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            documents(spark, []),
            create_small_dataframe(spark, [(1, generate_text(20, 1))], ITEMS_SCHEMA),
        ).collect()
        == []
    )
    assert_rows_equal(
        flag_contaminated(
            documents(spark, [(1, "a")]),
            create_small_dataframe(spark, [], ITEMS_SCHEMA),
        ),
        [(1, "a", [], False)],
    )


def test_masks_must_be_lossless():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(masks=("111111",))


def test_job_flags_all_verbatim_matches_with_low_flag_rate(spark, sample_dir):
    flagged_ids = {
        row.doc_id
        for row in jobs.decontamination(spark, sample_dir).collect()
        if row.contaminated
    }
    docs = read_table_rows(sample_dir, "documents")
    items = read_table_rows(sample_dir, "benchmark")
    verbatim_ids = {
        doc["doc_id"]
        for doc in docs
        if any(item["text"] in doc["text"] for item in items)
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < len(docs) / 10
    )
