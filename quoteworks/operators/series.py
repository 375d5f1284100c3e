"""Per-symbol daily close series and the jobs built on it.

The series has one point per (symbol, ``yyyy-MM-dd`` date): the mean of the
usable closes over the distinct rows of that symbol and date.  Windows then
run over series points, never over raw quote rows, so a symbol's window
partition holds at most one row per trading day however many rows it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import is_iso_form, iso_calendar_date, weekdays_before
from ..schemas import QUOTE_COLUMNS
from .market import direction, usable

TASK_QUOTES = 500_000  # quote rows behind the series that one task holds


def distinct_quotes(quotes: DataFrame) -> DataFrame:
    """Rows of the nine quote columns with exact repeats kept once (Spark's
    grouping treats NaN as equal to NaN and null as equal to null)."""
    return quotes.select(*QUOTE_COLUMNS).dropDuplicates()


def daily_close_series(quotes: DataFrame) -> DataFrame:
    """(symbol, date, close) series points with a usable close."""
    dated = quotes.where(F.col("symbol").isNotNull() & is_iso_form(F.col("date")))
    return (
        distinct_quotes(dated)
        .groupBy("symbol", "date")
        .agg(F.avg(usable(F.col("close"))).alias("close"))
        .where(F.col("close").isNotNull())
    )


def _by_symbol():
    return Window.partitionBy("symbol").orderBy("date")


def _dealt_by_symbol(rows: DataFrame, quotes: DataFrame) -> DataFrame:
    """Rows of the series of ``quotes``, dealt by symbol to tasks of bounded size.

    Windows that run both ways hold several sorted copies of a task's rows, many
    times the size of the shuffled data by which Spark would merge partitions.
    """
    tasks = max(quotes.sparkSession.sparkContext.defaultParallelism, -(-quotes.count() // TASK_QUOTES))
    return rows.repartition(tasks, "symbol")


def daily_returns(quotes: DataFrame) -> DataFrame:
    """Close-to-close return per series point against the previous point."""
    w = _by_symbol()
    s = daily_close_series(quotes)
    return (
        s.withColumn("prev_date", F.lag("date").over(w))
        .withColumn("prev_close", F.lag("close").over(w))
        .withColumn(
            "daily_return",
            F.when(F.col("prev_close") != 0, F.col("close") / F.col("prev_close") - 1),
        )
        .select("symbol", "date", "close", "prev_date", "prev_close", "daily_return")
    )


def moving_average_close(quotes: DataFrame, points: int = 20) -> DataFrame:
    """Trailing mean close over the latest ``points`` series points."""
    frame = _by_symbol().rowsBetween(-(points - 1), 0)
    return daily_close_series(quotes).select(
        "symbol",
        "date",
        "close",
        F.count(F.lit(1)).over(frame).cast("int").alias("window_size"),
        F.avg("close").over(frame).alias("ma20"),
    )


def breadth_vs_prev_close(quotes: DataFrame) -> DataFrame:
    """Per date: symbols closing above, below or level with their previous
    series close; a symbol's first point is not counted."""
    prev = F.lag("close").over(_by_symbol())
    s = daily_close_series(quotes).withColumn("prev_close", prev).where(
        F.col("prev_close").isNotNull()
    )
    return s.groupBy("date").agg(
        F.count_if(F.col("close") > F.col("prev_close")).alias("advances"),
        F.count_if(F.col("close") < F.col("prev_close")).alias("declines"),
        F.count_if(F.col("close") == F.col("prev_close")).alias("unchanged"),
    )


def advance_decline_line(quotes: DataFrame) -> DataFrame:
    """Per ``yyyy-MM-dd`` date: open-to-close advances, declines and their
    running net sum.  The running sum is a window over the per-date counts,
    one row per trading day."""
    d = direction(F.col("open"), F.col("close"))
    per_date = (
        quotes.where(is_iso_form(F.col("date")))
        .groupBy("date")
        .agg(F.count_if(d == 1).alias("advances"), F.count_if(d == -1).alias("declines"))
    )
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return per_date.withColumn(
        "ad_line", F.sum(F.col("advances") - F.col("declines")).over(running)
    )


def return_volatility(quotes: DataFrame) -> DataFrame:
    """Count, mean and sample standard deviation of each symbol's returns."""
    r = daily_returns(quotes).where(F.col("daily_return").isNotNull())
    return r.groupBy("symbol").agg(
        F.count("daily_return").alias("n_returns"),
        F.avg("daily_return").alias("mean_return"),
        F.stddev_samp("daily_return").alias("volatility"),
    )


def new_high_counts(quotes: DataFrame, lookback: int = 250) -> DataFrame:
    """Per date: symbols closing strictly above every close of their previous
    ``lookback`` series points (new highs), or strictly below (new lows)."""
    frame = _by_symbol().rowsBetween(-lookback, -1)
    s = (
        daily_close_series(quotes)
        .withColumn("_hi", F.max("close").over(frame))
        .withColumn("_lo", F.min("close").over(frame))
        .where(F.col("_hi").isNotNull())
    )
    return s.groupBy("date").agg(
        F.count_if(F.col("close") > F.col("_hi")).alias("new_highs"),
        F.count_if(F.col("close") < F.col("_lo")).alias("new_lows"),
    )


def monthly_ohlc(quotes: DataFrame) -> DataFrame:
    """Monthly bars per symbol over distinct rows with ``yyyy-MM-dd`` dates.

    Rows are first reduced to one (symbol, date) row, then to one row per
    month: open from the earliest date with a usable open, close from the
    latest date with a usable close.
    """
    dated = quotes.where(F.col("symbol").isNotNull() & is_iso_form(F.col("date")))
    days = (
        distinct_quotes(dated)
        .groupBy("symbol", "date")
        .agg(
            F.avg(usable(F.col("open"))).alias("d_open"),
            F.avg(usable(F.col("close"))).alias("d_close"),
            F.max(usable(F.col("high"))).alias("d_high"),
            F.min(usable(F.col("low"))).alias("d_low"),
            F.sum("volume").alias("d_volume"),
        )
    )
    has_open = F.when(F.col("d_open").isNotNull(), F.col("date"))
    has_close = F.when(F.col("d_close").isNotNull(), F.col("date"))
    return days.groupBy("symbol", F.substring("date", 1, 7).alias("month")).agg(
        F.min_by("d_open", has_open).alias("open"),
        F.max("d_high").alias("high"),
        F.min("d_low").alias("low"),
        F.max_by("d_close", has_close).alias("close"),
        F.sum("d_volume").alias("volume"),
        F.count(F.lit(1)).alias("days"),
    )


def total_return_series(quotes: DataFrame, dividends: DataFrame) -> DataFrame:
    """Return per series point with the dividends paid since the previous point.

    A dividend paid on a day without a point counts at the symbol's next one.
    Those up to its first point, which has no earlier close, and after its last
    count nowhere.  Exact repeats count once.  Payments and points share one
    shuffle by symbol, with no join.
    """
    cash = usable(F.col("dividends"))
    paid = (
        dividends.where(F.col("symbol").isNotNull() & is_iso_form(F.col("date")) & cash.isNotNull())
        .dropDuplicates()
        .select("symbol", "date", F.lit(None).cast("double").alias("close"), cash.alias("dividend"))
    )
    points = daily_close_series(quotes).withColumn("dividend", F.lit(None).cast("double"))
    # a running minimum from the last date backwards: the next date with a close
    backwards = Window.partitionBy("symbol").orderBy(F.desc("date")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    point = F.min(F.when(F.col("close").isNotNull(), F.col("date"))).over(backwards)
    earlier = F.col("prev_close").isNotNull()
    return (
        _dealt_by_symbol(points.unionByName(paid), quotes)
        .withColumn("date", point)
        .where(F.col("date").isNotNull())
        .groupBy("symbol", "date")
        .agg(F.max("close").alias("close"), F.coalesce(F.sum("dividend"), F.lit(0.0)).alias("dividend"))
        .withColumn("prev_close", F.lag("close").over(_by_symbol()))
        .select(
            "symbol", "date", "close", "prev_close", F.when(earlier, F.col("dividend")).alias("dividend"),
            F.when(F.col("prev_close") != 0, (F.col("close") + F.col("dividend")) / F.col("prev_close") - 1).alias("total_return"),
        )
    )


def _beside_benchmark(quotes: DataFrame, benchmark: str) -> DataFrame:
    """Daily returns of the other symbols with the benchmark's (``_b``) of that date."""
    r = daily_returns(quotes).where(F.col("daily_return").isNotNull())
    bench = r.where(F.col("symbol") == F.lit(benchmark)).select("date", F.col("daily_return").alias("_b"))
    return r.where(F.col("symbol") != F.lit(benchmark)).join(bench, "date")


def _moments(window) -> Column:
    """Size, means, scatter and extremes of the two returns over a window."""
    x, y = F.col("daily_return"), F.col("_b")
    n = F.count(F.lit(1)).over(window)
    return F.struct(
        n.alias("n"), F.avg(x).over(window).alias("x"), F.avg(y).over(window).alias("y"),
        (F.covar_pop(x, y).over(window) * n).alias("xy"), (F.var_pop(y).over(window) * n).alias("yy"),
        F.min(x).over(window).alias("x_min"), F.max(x).over(window).alias("x_max"),
        F.min(y).over(window).alias("y_min"), F.max(y).over(window).alias("y_max"))


def rolling_beta(quotes: DataFrame, benchmark: str = "ZQX", points: int = 250) -> DataFrame:
    """Beta to the benchmark over each symbol's latest ``points`` dates on which
    both have a return; null for a single date, and while either side's returns are all equal.

    Every series is cut into blocks of ``points`` dates, so a full window is
    the tail of one block and the head of the next.  Running moments from either end
    of each block are merged, which takes the same few steps whatever the window's
    size and keeps points outside it without influence.
    """
    place = F.row_number().over(_by_symbol()) - 1
    pairs = _dealt_by_symbol(_beside_benchmark(quotes, benchmark), quotes).withColumn("_block", F.floor(place / points)).withColumn("_place", place % points)
    block = Window.partitionBy("symbol", "_block")
    parts = pairs.withColumn("_head", _moments(block.orderBy("date"))).withColumn("_tail", _moments(block.orderBy(F.desc("date"))))
    tail = F.when(F.col("_place") < points - 1, F.lag("_tail", points - 1).over(_by_symbol()))
    a, b = F.col("_head"), F.col("_before")
    share = a["n"] * b["n"] / (a["n"] + b["n"])
    xy = a["xy"] + F.coalesce(b["xy"] + (a["x"] - b["x"]) * (a["y"] - b["y"]) * share, F.lit(0.0))
    yy = a["yy"] + F.coalesce(b["yy"] + (a["y"] - b["y"]) * (a["y"] - b["y"]) * share, F.lit(0.0))

    def vary(side: str) -> Column:
        return F.greatest(a[f"{side}_max"], b[f"{side}_max"]) > F.least(a[f"{side}_min"], b[f"{side}_min"])

    return parts.withColumn("_before", tail).select(
        "symbol", "date", (a["n"] + F.coalesce(b["n"], F.lit(0))).cast("int").alias("window_size"),
        F.when(vary("x") & vary("y"), xy / yy).alias("beta"))


def beta_to_benchmark(quotes: DataFrame, benchmark: str = "ZQX") -> DataFrame:
    """Correlation and beta of each symbol's daily returns against the
    benchmark's, over dates where both have a return.

    The benchmark side has at most one row per date; the join is on date and
    the optimizer picks broadcast or shuffle from its measured size.
    """
    pairs = _beside_benchmark(quotes, benchmark)
    x, y = F.col("daily_return"), F.col("_b")
    stats = pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.covar_samp(x, y).alias("_cov"),
        F.var_samp(x).alias("_vx"),
        F.var_samp(y).alias("_vy"),
    )
    ok = (F.col("n_common") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select(
        "symbol",
        "n_common",
        F.when(ok, F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("correlation"),
        F.when(ok, F.col("_cov") / F.col("_vy")).alias("beta"),
    )


def missing_trading_days(quotes: DataFrame) -> DataFrame:
    """Weekdays between a symbol's first and last valid date with no quote.

    Weekdays in the span come from arithmetic on the two end dates, so no
    calendar is expanded per symbol.
    """
    day = iso_calendar_date(F.col("date"))
    days = (
        quotes.where(F.col("symbol").isNotNull())
        .select("symbol", day.alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    weekday = F.dayofweek("day").between(2, 6)
    per = days.groupBy("symbol").agg(
        F.min("day").alias("first"),
        F.max("day").alias("last"),
        F.count(F.lit(1)).alias("present"),
        F.count_if(weekday).alias("_present_weekdays"),
    )
    span = weekdays_before(F.date_add("last", 1)) - weekdays_before(F.col("first"))
    return per.select(
        "symbol",
        F.date_format("first", "yyyy-MM-dd").alias("first_date"),
        F.date_format("last", "yyyy-MM-dd").alias("last_date"),
        "present",
        (span - F.col("_present_weekdays")).cast("bigint").alias("missing"),
    )
