"""Parsers that expand an anchor match into a PII span and validate it.

Each parser takes the text, the anchor's bounds, and ``floor``, the earliest offset a span may start at.
It returns None if the syntax does not match. No parser backtracks, so runtime is linear on any input.
"""

import ipaddress
import re
from string import ascii_letters, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

_DIGITS = frozenset(digits)
_ALPHANUMERIC = frozenset(ascii_letters + digits)
_MAILBOX_CHARS = _ALPHANUMERIC | set("._%+-")
_HOST_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_PHONE_CHARS = _DIGITS | set(" ().-")
_IPV6_CHARS = frozenset(hexdigits + ":")
_LOGIN_CHARS = _ALPHANUMERIC | set("._~%!$&'()*+,;=:-")
_CODE_CHARS = frozenset(ascii_uppercase + digits)
_SECRET_CHARS = _ALPHANUMERIC | set("_+/=.!@#$%^&*-")

# Matches the separator between a keyword and its value, as in 'Account no.: 123' or '"password": "abc"'.
_KEYWORD_SUFFIX_PATTERN = re.compile(
    r"""(?: (?:number|no|nr|id)\b\.?)?["']?[ \t]{0,3}(?P<sign>[:=#])?[ \t]{0,3}["']?""",
    re.I,
)
_MAX_IPV6_LENGTH = 39
_MAX_IBAN_LENGTH = 42
_MAX_STREET_LENGTH = 60


class ParseResult(NamedTuple):
    """A syntactically matching span. Even if it fails validation, no later match of the same kind starts inside it."""

    start: int
    end: int
    valid: bool = True


def _run_start(text: str, position: int, allowed_chars: frozenset, floor: int) -> int:
    while position > floor and text[position - 1] in allowed_chars:
        position -= 1
    return position


def _run_end(text: str, position: int, allowed_chars: frozenset) -> int:
    while text[position : position + 1] in allowed_chars:
        position += 1
    return position


def _group_ends(
    text: str,
    position: int,
    allowed_chars: frozenset,
    separators: tuple[str, ...],
    most: int | None = None,
) -> list[int]:
    """Return the end offsets of up to ``most`` runs of allowed characters joined by single separators."""
    ends = []
    while (
        len(ends) != most
        and (end := _run_end(text, position, allowed_chars)) > position
    ):
        ends.append(end)
        position = end + next(
            (len(sep) for sep in separators if text.startswith(sep, end)), 0
        )
    return ends


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in _DIGITS]


def _passes_luhn(card_digits: list[int]) -> bool:
    doubled = (2 * digit - 9 * (digit > 4) for digit in card_digits[-2::-2])
    return (sum(card_digits[::-2]) + sum(doubled)) % 10 == 0


def _passes_mod_97(code: str) -> bool:
    if not (15 <= len(code) <= 34 and code[:2].isalpha() and code[2:4].isdigit()):
        return False
    return int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1


def _find_phone_number_end(text: str, position: int) -> int:
    return position + len(
        text[position : _run_end(text, position, _PHONE_CHARS)].rstrip(" ().-")
    )


def _match_gap_after_keyword(text: str, start: int, end: int) -> re.Match | None:
    """Match the gap between a keyword and its value. Return None if the keyword is part of a longer word."""
    inside_word = text[start - 1 : start].isalpha() or text[end : end + 1].isalpha()
    return None if inside_word else _KEYWORD_SUFFIX_PATTERN.match(text, end)


def email(
    text: str, start: int, end: int, floor: int, dots: tuple[str, ...] = (".",)
) -> ParseResult | None:
    mailbox_start = _run_start(text, start, _MAILBOX_CHARS, floor)
    label_ends = _group_ends(text, end, _HOST_LABEL_CHARS, dots)
    return (
        ParseResult(mailbox_start, label_ends[-1])
        if mailbox_start < start and len(label_ends) > 1
        else None
    )


def spelled_email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    return email(
        text, start, end, floor, dots=(".", "[dot]", "(dot)", " [dot] ", " (dot) ")
    )


def ipv4(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    start = _run_start(text, start, _DIGITS, floor)
    ends = _group_ends(text, start, _DIGITS, (".",), most=4)
    if len(ends) < 4:
        return None
    octets = (octet.lstrip("0") for octet in text[start : ends[-1]].split("."))
    return ParseResult(
        start,
        ends[-1],
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv6 address. Require at least three groups and a digit to exclude scope operators and slices in code."""
    start = _run_start(text, start, _IPV6_CHARS, floor)
    end = _run_end(text, end, _IPV6_CHARS)
    candidate = text[start:end]
    has_word_boundaries = not (
        text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    )
    if (
        not has_word_boundaries
        or len(candidate) > _MAX_IPV6_LENGTH
        or sum(map(bool, candidate.split(":"))) < 3
    ):
        return ParseResult(start, end, False)
    try:
        ipaddress.IPv6Address(candidate)
    except ValueError:
        return ParseResult(start, end, False)
    return ParseResult(start, end, bool(_extract_digits(candidate)))


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    end = _group_ends(text, start, _DIGITS, (" ", "-"))[-1]
    card_digits = _extract_digits(text[start:end])
    return ParseResult(
        start, end, 13 <= len(card_digits) <= 19 and _passes_luhn(card_digits)
    )


def phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    end = _find_phone_number_end(text, start + 1)
    return ParseResult(start, end, 9 <= len(_extract_digits(text[start:end])) <= 15)


def local_phone(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a phone number without a country code, following a keyword or the ``tel:`` scheme."""
    if not (gap := _match_gap_after_keyword(text, start, end)):
        return None
    end = _find_phone_number_end(text, gap.end())
    return ParseResult(
        gap.end(), end, 7 <= len(_extract_digits(text[gap.end() : end])) <= 15
    )


def url_login(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse the username and password between a URL's scheme and host."""
    login_end = _run_end(text, end, _LOGIN_CHARS)
    return (
        ParseResult(end, login_end)
        if login_end > end and text.startswith("@", login_end)
        else None
    )


def street(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a street address: a house number and up to three capitalised words before the street suffix."""
    if text[end : end + 1].isalnum():
        return None
    floor = max(floor, start - _MAX_STREET_LENGTH)
    for n_words in range(4):
        word_start = _run_start(text, start, _ALPHANUMERIC, floor)
        word = text[word_start:start]
        if n_words and word.isdigit():
            return ParseResult(word_start, end, len(word) <= 5)
        if not word.istitle() or word_start == floor or text[word_start - 1] != " ":
            return None
        start = word_start - 1
    return None


def iban(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    if not (gap := _match_gap_after_keyword(text, start, end)):
        return None
    value = text[gap.end() : gap.end() + _MAX_IBAN_LENGTH]
    for length in reversed(_group_ends(value, 0, _CODE_CHARS, (" ",))):
        if _passes_mod_97(value[:length].replace(" ", "")):
            return ParseResult(gap.end(), gap.end() + length)
    return None


def account(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    gap = _match_gap_after_keyword(text, start, end)
    if not gap or not (ends := _group_ends(text, gap.end(), _CODE_CHARS, ("-", "/"))):
        return None
    return ParseResult(
        gap.end(), ends[-1], 6 <= len(_extract_digits(text[gap.end() : ends[-1]])) <= 20
    )


def secret(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse the value assigned to a key or password. Short values and plain words are marked invalid."""
    gap = _match_gap_after_keyword(text, start, end)
    if not gap or not gap["sign"]:
        return None
    value = text[gap.end() : _run_end(text, gap.end(), _SECRET_CHARS)].rstrip(".")
    is_plain_word = value.isalpha() and value[1:].islower()
    return ParseResult(
        gap.end(), gap.end() + len(value), len(value) >= 8 and not is_plain_word
    )
