"""Report text: how numbers and ranges are rendered in the written reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_text(value: Column) -> Column:
    """A double as Java prints it: shortest round-trip digits, at least one
    digit after the point, scientific (``1.0E7``, ``1.0E-4``) below 0.001 or
    from 10,000,000.  Spark's cast to string gives exactly this form."""
    return value.cast("double").cast("string")


def range_text(low: Column, high: Column) -> Column:
    """``min: X   max: Y`` with three spaces between the halves; null when
    either bound is null."""
    return F.concat(
        F.lit("min: "), double_text(low), F.lit("   max: "), double_text(high)
    )


def count_text(advances: Column, declines: Column) -> Column:
    """``inc: a   dec: b``; zero counts are printed."""
    return F.format_string("inc: %d   dec: %d", advances, declines)


def trimmed(value: Column) -> Column:
    """Text without surrounding ASCII white space of any kind, not only blanks."""
    return F.btrim(value, F.lit(" \t\n\r\x0b\f"))


def field_text(value: Column) -> Column:
    """A value as report text, null written as empty text."""
    return F.coalesce(value.cast("string"), F.lit(""))
