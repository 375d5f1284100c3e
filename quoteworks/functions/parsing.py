"""Strict text-to-number parsing for landed feed fields.

Spark's own casts are lenient (they trim blanks and accept ``1d``, ``inf``
or ``nan``), so each field is first matched against the exact form the feed
allows and only then cast.  Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or scientific number with an optional sign, or the text NaN.
# \A and \z anchor at the very ends: Java's $ would also match before a
# final carriage return.
DOUBLE_PATTERN = r"\A([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\z"
# An optional sign and digits only.
LONG_PATTERN = r"\A[+-]?[0-9]+\z"


def is_double_text(field: Column) -> Column:
    return field.rlike(DOUBLE_PATTERN)


def parse_double(field: Column) -> Column:
    """The field as a double, or null when it is not a strict number."""
    return F.when(is_double_text(field), field.try_cast("double"))


def parse_long(field: Column) -> Column:
    """The field as a 64-bit integer, or null when not digits or out of range."""
    return F.when(field.rlike(LONG_PATTERN), field.try_cast("bigint"))


def is_long_text(field: Column) -> Column:
    """True when the field is an integer that fits in 64 bits."""
    return parse_long(field).isNotNull()

# One carriage return at the very end of a line (CRLF files read as LF).
TRAILING_CR = r"\r\z"


def drop_trailing_cr(line: Column) -> Column:
    return F.regexp_replace(line, TRAILING_CR, "")
