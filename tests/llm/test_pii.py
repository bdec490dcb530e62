"""PII detection and redaction tests. All addresses, numbers and credentials are synthetic."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import jobs
from millrace.llm.pii import PiiScanner, find_personal_data, apply_redactions
from tests.llm.corpora import EDGE_CASE_DOCS, documents
from tests.support import assert_rows_equal, read_table_rows

SCANNER = PiiScanner()
FRAGMENTS = [
    *"@.-+ ()0179aZ_%é",
    "255",
    "256",
    "001",
    "1.2",
    "a@b.c",
    "4111 1111 1111 1111",
    "555-0100",
    "+1",
]


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_luhn_valid(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(digits(value)) <= 19 and is_luhn_valid(digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def find_pii_with_regex(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_parsers_match_regex_reference(text):
    assert [
        span for span in SCANNER.spans(text) if span[0] in PATTERNS
    ] == find_pii_with_regex(text)


@pytest.mark.parametrize(
    ("kind", "before", "value", "after"),
    [
        ("account", "Account no.: ", "12-345678", " is due"),
        ("account", "SSN ", "078-05-1120", "."),
        ("iban", "IBAN: ", "GB82 WEST 1234 5698 7654 32", " BIC X"),
        ("ip_six", "from ", "2001:db8::8a2e:7334", ", twice"),
        ("local_phone", "call tel:", "(555) 555-0100", "."),
        ("secret", '"api_key": "', "not-a-real-key-123", '"'),
        ("spelled_email", "write to ", "someone [at] example [dot] org", "."),
        ("street", "at ", "12 North Example Street", ", upstairs"),
        ("url_login", "ftp://", "someone:pw123", "@localhost/files"),
    ],
)
def test_detects_pii_from_context(kind, before, value, after):
    assert SCANNER.spans(before + value + after) == [
        (kind, len(before), len(before + value))
    ]


@pytest.mark.parametrize(
    "text",
    [
        "See https://example.org/a?b=1 at 10:30:15, or std::vector and a[1::2], in version 4.0.1.",
        "The accountant 1234567 took into account 12 cases; the token is hotel 555 0100. Password: required.",
        "IBAN: GB83 WEST 1234 5698 7654 32, on the High Street, card 4111 1111 1111 1112, host 1.2.3.256",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert SCANNER.spans(text) == []


@pytest.mark.parametrize(
    "unit", ["9", "a@", "999.", "+1", "token=", "://", "a:", "SSN-", "IBAN ", " Road"]
)
def test_scans_repeated_anchors_in_linear_time(unit):
    assert len(SCANNER.spans(unit * 50_000)) <= 1


def test_redaction_merges_overlaps_and_counts_code_points(spark):
    docs = find_personal_data(
        documents(spark, [(1, "😀 me@10.0.0.1 or +1 (555) 555-0100!")])
    )
    row = docs.withColumn(
        "masked", apply_redactions(F.col("text"), F.col("redactions"))
    ).first()
    assert row.spans == [("email", 2, 13), ("ip", 5, 13), ("phone", 17, 34)]
    assert row.masked == "😀 <EMAIL> or <PHONE>!"


def test_edge_case_rows_and_column_name_collisions(spark):
    result = find_personal_data(documents(spark, EDGE_CASE_DOCS, "SPANS", "annotation"))
    assert_rows_equal(result, [(*row, [], "extra", []) for row in EDGE_CASE_DOCS])


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).collect() == []


def test_job_matches_regex_reference(spark, sample_dir):
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        spans = find_pii_with_regex(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        expected.append(
            (row["doc_id"], *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    assert_rows_equal(jobs.personal_data(spark, sample_dir).drop("spans"), expected)
