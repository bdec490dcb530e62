from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from millrace.llm.tables import read_table
from millrace.storage.scratch import stored
from tests.llm.corpora import EDGE_CASE_DOCS, replace_words, generate_text, write_corpus

FOOTER = generate_text(10, 50)
PASSAGE = generate_text(25, 51)
CLEAN_DOCS = {
    n: generate_text(150, n, "southern" if n % 2 else "northern") for n in range(20)
}
DIRTY_DOCS = {
    20: "4711 ... 0815",
    21: f"{generate_text(50, 21)}\n{FOOTER}",
    22: f"{generate_text(50, 22)}\n{FOOTER}",
    23: CLEAN_DOCS[0],
    24: replace_words(CLEAN_DOCS[2], [70]),
    25: f"{generate_text(50, 25)} {replace_words(PASSAGE, [6, 14])}",
}


def test_each_stage_drops_expected_docs_and_preserves_clean_docs(
    spark, tmp_path, tokenizer
):
    labelled_rows = [
        (n, text, "southern" if n % 2 else "northern") for n, text in CLEAN_DOCS.items()
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*labelled_rows, *DIRTY_DOCS.items(), *EDGE_CASE_DOCS],
        benchmark=[(1, PASSAGE)],
    )
    extra_columns = dict.fromkeys(
        ["score", "row", "kept", "contaminated", "n_lines_removed"], F.lit("extra")
    )
    docs = read_table(spark, corpus_dir, "documents").withColumns(extra_columns)
    input_dtypes = docs.dtypes
    remaining_ids = CLEAN_DOCS.keys() | DIRTY_DOCS.keys()

    for (_, stage), dropped_id in zip(STAGES, [20, 23, 24, 25]):
        docs, remaining_ids = stored(stage(spark, docs, corpus_dir)), remaining_ids - {
            dropped_id
        }
        assert docs.dtypes == input_dtypes
        assert sorted(
            row.doc_id for row in docs.filter("doc_id BETWEEN 0 AND 99").collect()
        ) == sorted(remaining_ids)

    rows = STAGES[-1][1](spark, docs, corpus_dir).collect()
    for row in rows:
        assert row.round_trip and row.token_ids == tokenizer.encode_ordinary(row.text)
        assert (
            row.n_chars == len(row.text)
            and row.lang
            and {row[name] for name in extra_columns} == {"extra"}
        )
    texts = {row.doc_id: row.text for row in rows}
    assert CLEAN_DOCS.items() <= texts.items() and 904 in texts
    assert (texts[21], texts[22]) == (DIRTY_DOCS[21], generate_text(50, 22))


def test_empty_tables(spark, tmp_path):
    result = run(spark, write_corpus(tmp_path, documents=[], benchmark=[]))
    assert result.collect() == [] and "token_ids" in result.columns
