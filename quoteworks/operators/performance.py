"""How investments did: deepest falls, returns around payments, a momentum
portfolio and an index of the whole market.

All rest on the daily close series, with at most one point per symbol and trading
day, so windows by symbol stay small however many quote rows a symbol has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import iso_calendar_date
from .positions import number_rows
from .series import daily_close_series, daily_returns, monthly_ohlc


def max_drawdown(quotes: DataFrame) -> DataFrame:
    """Each symbol's lowest close relative to its highest one before, as a
    change from it, with the dates of that peak (its latest), of the trough (the earliest as
    deep) and of the first close back at the peak or above; null if none came.

    Closes of 0 or less are left out.  A symbol that never fell has a drawdown
    of 0 and no dates.  Both searches are running values over the sorted
    series: the latest peak so far, and from the end backwards the next one.
    """
    by_date = Window.partitionBy("symbol").orderBy("date")
    later = Window.partitionBy("symbol").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    peak_date = F.when(F.col("close") == F.col("peak"), F.col("date"))
    falls = (
        daily_close_series(quotes).where("close > 0")
        .withColumn("peak", F.max("close").over(by_date))
        .withColumn("at_peak", peak_date)
        .withColumn("peak_date", F.max("at_peak").over(by_date))
        .withColumn("recovery_date", F.min("at_peak").over(later))
        .select("symbol", F.struct((F.col("close") / F.col("peak") - 1).alias("fall"), "date", "peak_date", "recovery_date").alias("point"))
    )
    deepest = falls.groupBy("symbol").agg(F.min("point").alias("point"))
    fell = F.col("point.fall") < 0
    return deepest.select(
        "symbol", F.col("point.fall").alias("max_drawdown"), F.when(fell, F.col("point.peak_date")).alias("peak_date"),
        F.when(fell, F.col("point.date")).alias("trough_date"), F.when(fell, F.col("point.recovery_date")).alias("recovery_date"))


def dividend_event_study(quotes: DataFrame, dividends: DataFrame, span: int = 5) -> DataFrame:
    """Mean return, plain and less that of all symbols on the same date, from
    ``span`` trading days before dividend payments to ``span`` after.

    Days are counted along the symbol's own series, so a gap in it does not
    shift them.  Payments on a date without a close are left out, and repeated ones
    count once.  There is a row for every ``offset``, also without events.
    """
    paid = dividends.where("dividends is not null").select("symbol", "date", F.lit(True).alias("paid")).distinct()
    returns = daily_returns(quotes)
    market = returns.groupBy("date").agg(F.avg("daily_return").alias("market_return"))
    by_date = Window.partitionBy("symbol").orderBy("date")
    offsets = F.array_compact(F.array(*[F.when(F.lag("paid", k).over(by_date), F.lit(k)) for k in range(-span, span + 1)]))
    near = returns.join(paid, ["symbol", "date"], "left").withColumn("offsets", offsets).where("daily_return is not null")
    found = near.select("date", "daily_return", F.explode("offsets").alias("offset")).join(market, "date").groupBy("offset").agg(
        F.count("*").alias("events"), F.avg("daily_return").alias("mean_return"),
        F.avg(F.col("daily_return") - F.col("market_return")).alias("mean_excess"))
    every = quotes.sparkSession.range(-span, span + 1).select(F.col("id").cast("int").alias("offset"))
    return every.join(found, "offset", "left").select("offset", F.coalesce("events", F.lit(0)).alias("events"), "mean_return", "mean_excess")


def momentum_backtest(quotes: DataFrame, lookback: int = 12, groups: int = 10) -> DataFrame:
    """For each month the mean return of the ``1 / groups`` of symbols with the
    best earlier performance, rounded up, and of all candidates.

    A candidate has positive closes for the month, the one before and the one ``lookback``
    months before that, all counted in calendar months; its score is the
    change between the latter two.  Ties go to the smaller symbol.  Months are
    ranked over all tasks, so none holds the whole market.
    """
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    months = monthly_ohlc(quotes).where("close > 0").select("symbol", "month", "close", number.alias("number"))

    def close_before(count: int):
        exactly = Window.partitionBy("symbol").orderBy("number").rangeBetween(-count, -count)
        return F.max("close").over(exactly)

    scored = months.withColumn("last", close_before(1)).withColumn("base", close_before(lookback + 1)).where("last is not null and base is not null")
    scored = scored.select("symbol", "month", (F.col("last") / F.col("base")).alias("score"), (F.col("close") / F.col("last") - 1).alias("month_return"))
    ranked = number_rows(scored, [F.desc("score"), F.asc("symbol")], groups=["month"], name="place")
    sizes = ranked.groupBy("month").agg(F.count("*").alias("candidates"))
    held = F.ceil(F.col("candidates") / groups)
    return ranked.join(sizes, "month").groupBy("month", "candidates").agg(
        F.count_if(F.col("place") <= held).alias("held"), F.avg(F.when(F.col("place") <= held, F.col("month_return"))).alias("portfolio_return"),
        F.avg("month_return").alias("market_return"))


def market_index_levels(quotes: DataFrame) -> DataFrame:
    """A daily index in which all symbols start each calendar quarter with equal weight.

    A quarter's constituents are the symbols with a close in the quarter before;
    their bases are the last closes there.  The level at the end of a quarter times the
    mean of price / base is the level in the next one, where a symbol without a close on
    a date keeps its latest price.  The index starts at 100 and does not move in
    a quarter without constituents.  Closes that are not positive and finite are left out.

    A kept price adds nothing to a date's change, so each close only adds its
    own step since the last one, and no symbol is copied to dates without a close.
    What follows the sum per date runs over one row per trading day.
    """
    day = iso_calendar_date(F.col("date"))
    closes = daily_close_series(quotes).where(day.isNotNull() & (F.col("close") > 0) & (F.col("close") < float("inf")))
    closes = closes.withColumn("quarter", F.year(day) * 4 + F.quarter(day))
    by_date = Window.partitionBy("symbol").orderBy("date")
    quarter_before = Window.partitionBy("symbol").orderBy("quarter").rangeBetween(-1, -1)
    step = (F.col("close") - F.lag("close").over(by_date)) / F.max_by("close", "date").over(quarter_before)
    ends = ~F.col("quarter").eqNullSafe(F.lead("quarter").over(by_date))
    dates = closes.select("date", "quarter", step.alias("step"), ends.alias("ends")).groupBy("date", "quarter").agg(
        F.sum("step").alias("steps"), F.count_if("ends").alias("ends"))

    all_dates = Window.orderBy("date")
    constituents = F.coalesce(F.sum("ends").over(Window.orderBy("quarter").rangeBetween(-1, -1)), F.lit(0))
    moved = F.sum("steps").over(Window.partitionBy("quarter").orderBy("date"))
    growth = F.when(F.col("constituents") > 0, 1 + F.coalesce(moved, F.lit(0.0)) / F.col("constituents")).otherwise(1.0)
    at_end = F.when(~F.col("quarter").eqNullSafe(F.lead("quarter").over(all_dates)), F.col("growth"))
    chained = F.product("at_end").over(all_dates.rowsBetween(Window.unboundedPreceding, -1))
    return (
        dates.withColumn("constituents", constituents).withColumn("growth", growth).withColumn("at_end", at_end)
        .select("date", "constituents", (100 * F.coalesce(chained, F.lit(1.0)) * F.col("growth")).alias("level")))
