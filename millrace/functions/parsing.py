"""Strict parsers for string columns. Malformed values become null instead of failing the job.

Spark's built-in casts are lenient: they trim whitespace and accept 'NaN', '1d' or '2020-1-1'. Each
parser therefore validates its input against a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.numeric import is_finite

INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
PLAIN_NUMBER = r"[0-9]++(?:\.[0-9]++)?"
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def to_int(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign."""
    return F.when(matches(text, INTEGER), text.try_cast("int"))


def to_long(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign."""
    return F.when(matches(text, INTEGER), text.try_cast("bigint"))


def to_double(text: Column) -> Column:
    """Parse a finite double, allowing a sign, an exponent and surrounding spaces."""
    parsed = text.try_cast("double")
    return F.when(matches(text, f" *+{DECIMAL} *+") & is_finite(parsed), parsed)


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(matches(text, ISO_DATE), text.try_cast("date"))


def extract_number(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a regex capture group as a double, or null if the pattern does not match."""
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit("")).cast("double")


def words(text: Column) -> Column:
    """Split on spaces (U+0020) and drop empty tokens."""
    return F.array_remove(F.split(text, " "), "")
