"""Data-quality checks and cleaning of the typed quote table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import any_calendar_date, is_iso_form, iso_calendar_date
from ..functions.text import trimmed
from ..schemas import PRICE_COLUMNS, QUOTE_COLUMNS
from .market import usable

# Ticker form: 1-5 upper-case ASCII letters, optionally a dot and 1-2 more.
SYMBOL_FORM = r"\A[A-Z]{1,5}(\.[A-Z]{1,2})?\z"


def duplicate_quote_rows(quotes: DataFrame) -> DataFrame:
    """Groups of two or more rows equal in all nine columns, with the size.
    Spark's grouping treats null = null and NaN = NaN."""
    return (
        quotes.groupBy(*QUOTE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def symbol_coverage(quotes: DataFrame) -> DataFrame:
    """Per non-null symbol: date span and count over ``yyyy-MM-dd`` dates,
    all rows, and rows that repeat an earlier row exactly.

    Repeats are counted by grouping on all nine columns first; that partial
    result feeds the per-symbol totals in a second, much smaller aggregation.
    """
    groups = (
        quotes.where(F.col("symbol").isNotNull())
        .groupBy(*QUOTE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    iso = F.when(is_iso_form(F.col("date")), F.col("date"))
    return groups.groupBy("symbol").agg(
        F.min(iso).alias("first_date"),
        F.max(iso).alias("last_date"),
        F.count_distinct(iso).alias("dates"),
        F.sum("_copies").alias("quote_rows"),
        F.sum(F.col("_copies") - 1).alias("repeat_rows"),
    )


def sanity_problems(quotes: DataFrame) -> DataFrame:
    """Every row breaking a consistency rule, with the broken rules in order."""
    sym = F.col("symbol")
    prices = [F.col(p) for p in PRICE_COLUMNS]
    o, h, lo, c = (usable(F.col(n)) for n in ("open", "high", "low", "close"))
    missing_sym = sym.isNull() | (sym == "")
    any_missing = F.lit(False)
    nonpositive = F.lit(False)
    for p in prices:
        any_missing = any_missing | p.isNull() | F.isnan(p)
        nonpositive = nonpositive | F.coalesce((usable(p) <= 0), F.lit(False))
    all_four = o.isNotNull() & h.isNotNull() & lo.isNotNull() & c.isNotNull()
    outside = all_four & ((o < lo) | (o > h) | (c < lo) | (c > h))
    rules = [
        ("symbol_missing", missing_sym),
        ("symbol_form", ~missing_sym & ~F.coalesce(sym.rlike(SYMBOL_FORM), F.lit(False))),
        ("date_form", iso_calendar_date(F.col("date")).isNull()),
        ("price_missing", any_missing),
        ("price_nonpositive", nonpositive),
        ("high_below_low", F.coalesce(h < lo, F.lit(False))),
        ("outside_range", outside),
        ("volume_missing", F.col("volume").isNull()),
        ("volume_negative", F.coalesce(F.col("volume") < 0, F.lit(False))),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
        lambda x: x.isNotNull(),
    )
    return (
        quotes.select(*QUOTE_COLUMNS)
        .withColumn("problems", problems)
        .where(F.size("problems") > 0)
    )


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Normalised symbol (trimmed, upper-case) and date (a date type from
    either dated form), NaN prices as null, unusable rows dropped, exact
    repeats kept once.  Running it on its own output changes nothing."""
    symbol = F.upper(trimmed(F.col("symbol")))
    day = any_calendar_date(F.col("date").cast("string"))
    cleaned = quotes.select(
        "exchange",
        symbol.alias("symbol"),
        day.alias("date"),
        *[usable(F.col(p)).alias(p) for p in ("open", "high", "low", "close")],
        "volume",
        usable(F.col("adj_close")).alias("adj_close"),
    ).where(F.col("symbol").isNotNull() & (F.col("symbol") != "") & F.col("date").isNotNull())
    return cleaned.dropDuplicates()


def symbol_case_variants(quotes: DataFrame) -> DataFrame:
    """Normalised symbols written under two or more raw spellings."""
    norm = F.upper(trimmed(F.col("symbol")))
    per = (
        quotes.where(F.col("symbol").isNotNull())
        .withColumn("norm_symbol", norm)
        .where(F.col("norm_symbol") != "")
        .groupBy("norm_symbol")
        .agg(
            F.array_sort(F.collect_set("symbol")).alias("variants"),
            F.count(F.lit(1)).alias("quote_rows"),
        )
    )
    return per.where(F.size("variants") >= 2)
