"""Dividend jobs: yield against the quotes, annual totals, referential check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import year_of
from .market import usable


def dividend_yield(dividends: DataFrame, quotes: DataFrame) -> DataFrame:
    """Distinct paid dividends with the same symbol's close on that date
    (mean of distinct usable positive closes) and the yield."""
    paid = dividends.where(F.col("dividends").isNotNull()).dropDuplicates()
    c = usable(F.col("close"))
    closes = (
        quotes.select("symbol", "date", c.alias("close"))
        .where(F.col("close") > 0)
        .distinct()
        .groupBy("symbol", "date")
        .agg(F.avg("close").alias("close"))
    )
    joined = paid.join(closes, ["symbol", "date"], "left")
    return joined.select(
        "exchange",
        "symbol",
        "date",
        "dividends",
        "close",
        (F.col("dividends") / F.col("close")).alias("yield"),
    )


def annual_dividend_totals(dividends: DataFrame) -> DataFrame:
    """Payments and cash per symbol and calendar year, repeats once."""
    paid = (
        dividends.where(F.col("symbol").isNotNull() & F.col("dividends").isNotNull())
        .dropDuplicates()
        .withColumn("year", year_of(F.col("date")))
        .where(F.col("year").isNotNull())
    )
    return paid.groupBy("symbol", "year").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("dividends").alias("total")
    )


def dividends_without_quotes(dividends: DataFrame, quotes: DataFrame) -> DataFrame:
    """Dividend rows whose symbol text never occurs among the quotes.  The
    quote side is reduced to its distinct symbols before the anti join."""
    symbols = quotes.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    return dividends.where(F.col("symbol").isNotNull()).join(symbols, "symbol", "left_anti").select(
        "exchange", "symbol", "date", "dividends"
    )
