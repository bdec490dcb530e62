from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import jobs
from millrace.llm.bpe import Encoder, decode_documents, encode_documents
from millrace.llm.vocabulary import PRE_TOKEN_PATTERN, load_ranks
from millrace.session import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_DOCS, documents
from tests.support import assert_rows_equal, read_table_rows

EDGE_CASE_TEXTS = [
    "I'll say it's 'quoted'  twice \n\n  <|endoftext|> 1234567 \x1c\x1f\x85\xa0  end   ",
    "a" * 20_001,
    "ab" * 5000 + " " * 3000 + "!?" * 2000,
    "日本語のテキスト、한국어 текст نص 👩‍👩‍👧 é",
    " ".join(map(chr, range(1, 0x3100))),
    " ",
    "  a\xa0 b\n c\t\t d 　 e  ",
]


@pytest.fixture(scope="module")
def encoder(ranks):
    return Encoder(ranks)


@settings(deadline=None, max_examples=400)
@given(st.text() | st.text("aeinrst '-") | st.text("=-. \n0"))
def test_encoder_matches_tiktoken(encoder, tokenizer, text):
    packed = b"".join(map(encoder.encode_pre_token, PRE_TOKEN_PATTERN.findall(text)))
    assert memoryview(packed).cast("i").tolist() == tokenizer.encode_ordinary(text)


def test_edge_case_rows_and_column_name_collisions(spark, ranks, tokenizer):
    rows = [*EDGE_CASE_DOCS, *enumerate(EDGE_CASE_TEXTS)]
    docs = documents(spark, rows, "token_ids", "annotation")
    expected = [
        (
            *row,
            tokenizer.encode_ordinary(row[1] or ""),
            "extra",
            (row[1] or "").encode(),
        )
        for row in rows
    ]
    assert_rows_equal(encode_documents(docs, ranks, decode=True), expected)
    assert_rows_equal(decode_documents(encode_documents(docs, ranks), ranks), expected)


def test_null_ids_decode_to_null(spark, ranks):
    encoded = create_small_dataframe(
        spark, [(None,), ([None],), ([],)], "token_ids array<int>"
    )
    assert_rows_equal(
        decode_documents(encoded, ranks).select("decoded"), [(None,), (None,), (b"",)]
    )


def test_empty_table(spark, ranks):
    assert encode_documents(documents(spark, []), ranks).collect() == []


def test_vocabulary_must_cover_every_byte(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        load_ranks(str(tmp_path / "ranks"))


def test_job_digests(spark, sample_dir, tokenizer):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        token_ids = tokenizer.encode_ordinary(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), row["text"])
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_rows_equal(jobs.bpe_round_trip(spark, sample_dir), expected)
