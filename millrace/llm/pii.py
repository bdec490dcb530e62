"""PII detection and redaction using anchor expansion.

A single Aho-Corasick pass finds the anchors where PII may occur: at-signs, URL schemes, digit
patterns and keywords. Parsers run only at those positions to find the exact span boundaries.
"""

from collections.abc import Callable, Iterable
from itertools import product
from string import digits, hexdigits

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import pii_parsers as parsers
from millrace.llm.batches import Kernel, annotate

Span = tuple[str, int, int]

_RESULT_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int>>, "
    "redactions array<struct<start: int, end: int, replacement: string>>"
)


def _concat_combinations(*choices: Iterable[str]) -> list[str]:
    return ["".join(parts) for parts in product(*choices)]


def _case_variants(*words: str) -> list[str]:
    return sorted(
        {
            case_fn(word)
            for word in words
            for case_fn in (str.lower, str.upper, str.capitalize, str.title)
        }
    )


# Maps each PII kind to its anchors and parser. Entry order determines the output order of spans.
KINDS: dict[
    str, tuple[list[str], Callable[[str, int, int, int], parsers.ParseResult | None]]
] = {
    "email": (["@"], parsers.email),
    "ip": (_concat_combinations(digits, ".", digits), parsers.ipv4),
    "card": (_concat_combinations(digits, ("", " ", "-"), digits), parsers.card),
    "phone": (_concat_combinations("+", digits), parsers.phone),
    "account": (
        _case_variants("account", "acct", "ssn", "passport", "tax id", "customer id"),
        parsers.account,
    ),
    "iban": (_case_variants("iban"), parsers.iban),
    "ip_six": (_concat_combinations(hexdigits, ":", hexdigits + ":"), parsers.ipv6),
    "local_phone": (
        _case_variants("tel", "phone", "telephone", "mobile", "fax"),
        parsers.local_phone,
    ),
    "secret": (
        _case_variants(
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "apikey",
            "access_key",
            "secret_key",
        ),
        parsers.secret,
    ),
    "spelled_email": (["[at]", "(at)", " [at] ", " (at) "], parsers.spelled_email),
    "street": (
        [" Street", " Avenue", " Road", " Boulevard", " Lane", " Drive"],
        parsers.street,
    ),
    "url_login": (["://"], parsers.url_login),
}


class PiiScanner:
    def __init__(self) -> None:
        self._anchors = ahocorasick.Automaton()
        for kind, (anchors, parse) in KINDS.items():
            for anchor in anchors:
                self._anchors.add_word(anchor, (kind, len(anchor), parse))
        self._anchors.make_automaton()
        self._order = {kind: index for index, kind in enumerate(KINDS)}

    def spans(self, text: str) -> list[Span]:
        """Return the leftmost matches, sorted by kind and then start. Only spans of different kinds can overlap."""
        matches = []
        last_match_end = dict.fromkeys(KINDS, 0)
        for last_index, (kind, anchor_length, parse) in self._anchors.iter(text):
            start = last_index + 1 - anchor_length
            if start >= last_match_end[kind] and (
                parsed := parse(text, start, last_index + 1, last_match_end[kind])
            ):
                last_match_end[kind] = parsed.end
                if parsed.valid:
                    matches.append((kind, parsed.start, parsed.end))
        return sorted(matches, key=lambda span: self._order[span[0]])


def _build_redactions(spans: list[Span]) -> list[tuple[int, int, str]]:
    """Build one redaction per group of overlapping spans, in reverse order so offsets stay valid as they are applied."""
    redactions = []
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if redactions and start < redactions[-1][1]:
            prev_start, prev_end, placeholder = redactions.pop()
            redactions.append((prev_start, max(prev_end, end), placeholder))
        else:
            redactions.append((start, end, f"<{kind.upper()}>"))
    return redactions[::-1]


def _create_scan_kernel() -> Kernel:
    scanner = PiiScanner()

    def scan(texts: pa.Array) -> tuple[list, list]:
        spans = [scanner.spans(text) for text in texts.to_pylist()]
        return spans, [_build_redactions(text_spans) for text_spans in spans]

    return scan


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Scan each ``text`` in full and add its PII ``spans`` and the ``redactions`` that mask them.

    Offsets are zero-based code point positions, end exclusive. Null or empty text gives two empty
    arrays. Rows, including duplicates, are scanned independently and keep their other columns;
    existing ``spans`` and ``redactions`` columns are overwritten. No shuffle is required.
    """
    return annotate(docs, _create_scan_kernel, _RESULT_SCHEMA)


def apply_redactions(text: Column, redactions: Column) -> Column:
    """Replace each redacted span with a placeholder such as ``<EMAIL>``. Null text stays null."""

    def apply_redaction(acc: Column, redaction: Column) -> Column:
        return F.overlay(
            acc,
            redaction["replacement"],
            redaction["start"] + 1,
            redaction["end"] - redaction["start"],
        )

    return F.aggregate(redactions, text, apply_redaction)
