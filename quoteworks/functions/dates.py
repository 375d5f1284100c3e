"""Date-text forms used by the quote and dividend feeds.

Dates arrive as text, normally ``yyyy-MM-dd``, sometimes ``yyyy/MM/dd`` or
null.  Each job decides which forms it accepts, so these helpers
return null for anything else instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_FORM = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SLASH_FORM = r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}\z"


def is_iso_form(date: Column) -> Column:
    """True for text shaped ``yyyy-MM-dd`` (not checked as a calendar date)."""
    return F.coalesce(date.rlike(ISO_FORM), F.lit(False))


def is_dated_form(date: Column) -> Column:
    """True for text shaped ``yyyy-MM-dd`` or ``yyyy/MM/dd``."""
    return F.coalesce(date.rlike(ISO_FORM) | date.rlike(SLASH_FORM), F.lit(False))


def year_of(date: Column) -> Column:
    """Year as an int from either dated form, else null."""
    return F.when(is_dated_form(date), F.substring(date, 1, 4).cast("int"))


def iso_calendar_date(date: Column) -> Column:
    """A valid calendar date written ``yyyy-MM-dd``, as a date; else null."""
    return F.when(is_iso_form(date), F.try_to_date(date, "yyyy-MM-dd"))


def any_calendar_date(date: Column) -> Column:
    """A valid calendar date in either dated form, as a date; else null."""
    return F.when(
        is_dated_form(date),
        F.try_to_date(F.translate(date, "/", "-"), "yyyy-MM-dd"),
    )


def weekdays_before(day: Column) -> Column:
    """Number of Monday-to-Friday days from 1970-01-05 (a Monday) up to, not
    including, ``day``; the difference of two values counts weekdays between."""
    e = F.datediff(day, F.lit("1970-01-05").cast("date"))
    weeks = F.floor(e / 7)
    rest = e - weeks * 7
    return weeks * 5 + F.least(rest, F.lit(5))


def utc_day(seconds: Column) -> Column:
    """The UTC calendar day of Unix seconds as a date, whatever the session
    time zone (plain day arithmetic from 1970-01-01)."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))


def utc_month(seconds: Column) -> Column:
    """``yyyy-MM`` of the UTC calendar day of Unix seconds."""
    return F.date_format(utc_day(seconds), "yyyy-MM")
