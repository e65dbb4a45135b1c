"""Strict parsing of sales export text into typed values.

Spark's casts are lenient (``CAST(' 4' AS INT)`` is 4 and ``to_date`` accepts three-digit
months), so each parser first checks the exact text form with a regular expression and only
then converts. Empty text is null for every type; text of the wrong form is null as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms: an optional sign and ASCII digits (INT); plain decimal or exponent
# notation (DOUBLE); month/day/year with one- or two-digit month and day and a four-digit year.
# The patterns end in \z, the very end of the text: Java's $ would also match before a final
# line break, and Spark's casts would then trim the break away.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DATE_FORMAT = "M/d/yyyy"


def parse_int(text: Column) -> Column:
    """32-bit integer from sign-and-digits text; null when empty, malformed or out of range."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_bigint(text: Column) -> Column:
    """64-bit integer from sign-and-digits text; null when empty, malformed or out of range."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """Double from plain decimal or exponent text; null otherwise."""
    return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))


def parse_date(text: Column) -> Column:
    """Date from month/day/year text, zero padding optional; null unless a real calendar date."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, DATE_FORMAT))


def parse_string(text: Column) -> Column:
    """Text kept verbatim, except that empty text is null."""
    return F.when(text != "", text)


_PARSERS = {"int": parse_int, "bigint": parse_bigint, "double": parse_double, "date": parse_date, "string": parse_string}


def parse_value(text: Column, kind: str) -> Column:
    """Parse ``text`` as ``kind`` (one of int, bigint, double, date, string)."""
    return _PARSERS[kind](text)


def is_bad_value(text: Column, kind: str) -> Column:
    """True where ``text`` is non-empty but not a valid value of ``kind``."""
    if kind == "string":
        return F.lit(False)
    return text.isNotNull() & (text != "") & parse_value(text, kind).isNull()
