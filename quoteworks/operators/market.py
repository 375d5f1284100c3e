"""Volume and price jobs over daily quotes.

Keys are raw text: case, surrounding spaces and the empty string all make
different symbols, a null symbol is its own group, and the exchange is not
part of the key.  Every aggregate is a plain ``groupBy`` so Spark combines
partially before the shuffle; a hot symbol costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import any_calendar_date, year_of
from ..functions.text import count_text, range_text
from ..schemas import PRICE_COLUMNS


def usable(price: Column) -> Column:
    """The price when it is a number: null for null and for NaN."""
    return F.when(~F.isnan(price), price)


def total_volume(quotes: DataFrame, key: str = "symbol") -> DataFrame:
    """Exact 64-bit volume sum per key over all rows, repeats included.

    Null volumes are skipped (a group of only nulls gives null).  A sum that
    does not fit in 64 bits raises instead of wrapping, also in a session
    with ANSI mode off.
    """
    return quotes.groupBy(key).agg(exact_sum(F.col("volume")).alias("total_volume"))


def exact_sum(value: Column) -> Column:
    """64-bit sum that raises on overflow whatever the ANSI setting:
    ``try_sum`` gives null on overflow, which is turned into an error unless
    the group simply had no values."""
    total = F.try_sum(value)
    return (
        F.when(F.count(value) == 0, F.lit(None).cast("bigint"))
        .when(total.isNull(), F.raise_error(F.lit("ARITHMETIC_OVERFLOW: 64-bit volume sum")).cast("bigint"))
        .otherwise(total)
    )


def check_price_column(column: str) -> str:
    """Return the lower-cased price column, or raise ``ValueError`` for any
    name that is not one of the five prices (``volume`` included)."""
    name = column.lower() if isinstance(column, str) else column
    if name not in PRICE_COLUMNS:
        raise ValueError(
            f"unknown price column {column!r}; use one of {', '.join(PRICE_COLUMNS)}"
        )
    return name


def select_price(quotes: DataFrame, column: str) -> DataFrame:
    """(symbol, price) for a price column chosen at run time in any case."""
    name = check_price_column(column)
    return quotes.select("symbol", F.col(name).alias("price"))


def price_range(quotes: DataFrame, column: str) -> DataFrame:
    """Smallest and largest value of one price column per symbol.

    NaN and null are ignored; a group with no usable value gets nulls.
    There is no starting sentinel, so any real extreme is reported as is.
    """
    price = usable(F.col("price"))
    return select_price(quotes, column).groupBy("symbol").agg(
        F.min(price).alias("min_price"), F.max(price).alias("max_price")
    )


def open_range(quotes: DataFrame) -> DataFrame:
    """Lowest and highest opening price per symbol."""
    return price_range(quotes, "open")


def all_price_ranges(quotes: DataFrame) -> DataFrame:
    """Min and max of all five prices per symbol in one aggregation."""
    aggs = []
    for name in PRICE_COLUMNS:
        price = usable(F.col(name))
        aggs += [F.min(price).alias(f"{name}_min"), F.max(price).alias(f"{name}_max")]
    return quotes.groupBy("symbol").agg(*aggs)


def direction(open_: Column, close: Column) -> Column:
    """+1 when close beat open, -1 otherwise (flat day, lower close or a NaN
    in either), null when either price is null.  Spark orders NaN above every
    number, hence the explicit NaN guard on the close."""
    up = (close > open_) & ~F.isnan(close) & ~F.isnan(open_)
    return (
        F.when(open_.isNull() | close.isNull(), F.lit(None))
        .when(up, F.lit(1))
        .otherwise(F.lit(-1))
        .cast("int")
    )


def price_direction(quotes: DataFrame) -> DataFrame:
    """Every quote row, unchanged, plus its ``direction``."""
    return quotes.withColumn("direction", direction(F.col("open"), F.col("close")))


def advance_decline(quotes: DataFrame, key: str = "date") -> DataFrame:
    """Per date: rows whose close beat their open, and all other rows with both
    prices present.  The direction is computed before the shuffle, so only
    two small counters per date and task cross the network."""
    d = direction(F.col("open"), F.col("close"))
    return quotes.groupBy(key).agg(
        F.count_if(d == 1).alias("advances"), F.count_if(d == -1).alias("declines")
    )


def top_symbols_by_volume(quotes: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest symbol totals, ranked, ties to symbol bytes.

    ``orderBy().limit()`` plans as a distributed top-k: each task keeps ``n``
    candidates and only those reach the final merge.
    """
    totals = total_volume(quotes.where(F.col("symbol").isNotNull())).where(
        F.col("total_volume").isNotNull()
    )
    top = totals.orderBy(F.desc("total_volume"), F.asc("symbol")).limit(n)
    w = Window.orderBy(F.desc("total_volume"), F.asc("symbol"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "symbol", "total_volume"
    )


def top_volume_days(quotes: DataFrame, n: int = 5) -> DataFrame:
    """Each symbol's ``n`` dates of highest summed volume, ties to the earlier
    date.  The window runs over (symbol, date) sums, at most one row per date
    per symbol, so even the busiest symbol's partition stays small."""
    days = (
        quotes.where(F.col("symbol").isNotNull() & F.col("date").isNotNull())
        .groupBy("symbol", "date")
        .agg(F.sum("volume").alias("day_volume"))
        .where(F.col("day_volume").isNotNull())
    )
    w = Window.partitionBy("symbol").orderBy(F.desc("day_volume"), F.asc("date"))
    return (
        days.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("symbol", "rank", "date", "day_volume")
    )


def exchange_volume_share(quotes: DataFrame) -> DataFrame:
    """Each exchange's share of the day's volume.  The per-date total is a
    window over the small (date, exchange) aggregate, not over quote rows."""
    per = (
        quotes.where(F.col("date").isNotNull() & F.col("volume").isNotNull())
        .groupBy("date", "exchange")
        .agg(F.sum("volume").alias("volume"))
    )
    day_total = F.sum("volume").over(Window.partitionBy("date"))
    return per.withColumn(
        "share",
        F.when(day_total != 0, F.col("volume") / day_total),
    )


def distinct_symbols_per_date(quotes: DataFrame) -> DataFrame:
    """Distinct non-null raw symbols and all rows per date text."""
    return quotes.groupBy("date").agg(
        F.count_distinct("symbol").alias("symbols"), F.count(F.lit(1)).alias("quote_rows")
    )


def volume_by_weekday(quotes: DataFrame) -> DataFrame:
    """Rows, volume and mean volume by English weekday name of valid dates."""
    day = any_calendar_date(F.col("date"))
    return (
        quotes.where(day.isNotNull())
        .groupBy(F.date_format(day, "EEEE").alias("weekday"))
        .agg(
            F.count(F.lit(1)).alias("quote_rows"),
            F.sum("volume").alias("volume"),
            F.avg("volume").alias("mean_volume"),
        )
    )


def with_year(quotes: DataFrame) -> DataFrame:
    """Adds ``year`` from a ``yyyy-MM-dd`` or ``yyyy/MM/dd`` date, else null."""
    return quotes.withColumn("year", year_of(F.col("date")))


def volume_rollup(quotes: DataFrame) -> DataFrame:
    """Volume and rows for (exchange, year, symbol), (exchange, year),
    (exchange) and the grand total, tagged with the grouping level."""
    rolled = (
        with_year(quotes)
        .rollup("exchange", "year", "symbol")
        .agg(
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("quote_rows"),
            F.grouping_id().alias("_gid"),
        )
    )
    # grouping_id has a bit per rolled-up column: 0 -> all three grouped.
    level = (
        F.when(F.col("_gid") == 0, 3)
        .when(F.col("_gid") == 1, 2)
        .when(F.col("_gid") == 3, 1)
        .otherwise(0)
    )
    return rolled.select(
        level.cast("int").alias("level"), "exchange", "year", "symbol", "volume", "quote_rows"
    )


def volume_cube(quotes: DataFrame) -> DataFrame:
    """Volume and rows for every combination of exchange and year with
    subtotals; ``by_*`` flags tell grouped from rolled-up columns."""
    cubed = (
        with_year(quotes)
        .cube("exchange", "year")
        .agg(
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("quote_rows"),
            F.grouping("exchange").alias("_ge"),
            F.grouping("year").alias("_gy"),
        )
    )
    return cubed.select(
        "exchange",
        "year",
        (F.col("_ge") == 0).alias("by_exchange"),
        (F.col("_gy") == 0).alias("by_year"),
        "volume",
        "quote_rows",
    )


def approx_distinct_symbols_per_year(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raw symbols per year; memory per
    year is fixed by ``rsd`` and partial sketches merge before the shuffle."""
    return (
        with_year(quotes)
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.approx_count_distinct("symbol", rsd).cast("double").alias("est_symbols"))
    )


def approx_volume_quantiles(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of volume per symbol from mergeable quantile
    summaries; rank error is at most 1/``accuracy`` of the group size."""
    q = F.percentile_approx("volume", [0.25, 0.5, 0.75], accuracy)
    return (
        quotes.where(F.col("symbol").isNotNull() & F.col("volume").isNotNull())
        .groupBy("symbol")
        .agg(F.count("volume").alias("n_values"), q.alias("_q"))
        .select(
            "symbol",
            "n_values",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"),
        )
    )


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows ordered by the key's bytes (Spark's binary string order), nulls
    first; a parallel range sort."""
    return df.orderBy(F.col(key).asc_nulls_first())


def volume_order() -> list[Column]:
    """Least volume first, nulls before all, ties by symbol bytes."""
    return [F.col("total_volume").asc_nulls_first(), F.col("symbol").asc_nulls_first()]


def sort_by_volume(totals: DataFrame) -> DataFrame:
    """Volume totals least first; rows are neither merged nor dropped."""
    return totals.orderBy(*volume_order())


def range_report(ranges: DataFrame) -> DataFrame:
    """Add ``report``, the text ``min: X   max: Y``, to price ranges."""
    return ranges.withColumn("report", range_text(F.col("min_price"), F.col("max_price")))


def advance_decline_report(counts: DataFrame) -> DataFrame:
    """Add ``report``, the text ``inc: a   dec: b``, to counts per date or symbol."""
    return counts.withColumn("report", count_text(F.col("advances"), F.col("declines")))
