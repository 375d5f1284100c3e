"""Jobs over the daily quote table: volume, price ranges and direction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import tables
from ..operators import market
from ..operators.positions import number_rows
from ..session import run_folder
from ..sources.quote_text import read_volume_totals
from ..sources.reports import write_report


def total_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total traded volume per raw symbol over all quote rows."""
    return market.total_volume(tables.quotes(spark, data_dir))


def rank_volume_totals(totals: DataFrame) -> DataFrame:
    """Ranks saved total lines by total ascending (nulls first), ties by
    symbol bytes; lines are not aggregated again."""
    return number_rows(totals, market.volume_order(), name="rank").select("rank", "symbol", "total_volume")


def volume_ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the totals report, reads it back as a second chained job and
    ranks its lines by volume, least first."""
    folder = run_folder(spark, "volume-totals")
    write_report(total_volume_report(spark, data_dir), folder, "symbol", "total_volume")
    return rank_volume_totals(read_volume_totals(spark, folder))


def open_range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest open per symbol with its ``min: X   max: Y`` text."""
    return market.range_report(market.open_range(tables.quotes(spark, data_dir)))


def price_range_report(spark: SparkSession, data_dir: str, column: str = "High") -> DataFrame:
    """Range of a caller-chosen price column (any letter case) per symbol.
    An unknown column raises before any data is read."""
    market.check_price_column(column)
    return market.range_report(market.price_range(tables.quotes(spark, data_dir), column))


def advance_decline_counts(quotes: DataFrame) -> DataFrame:
    return market.advance_decline_report(market.advance_decline(quotes))


def advance_decline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw date text: advances, declines and ``inc: a   dec: b``."""
    return advance_decline_counts(tables.quotes(spark, data_dir))


def advance_decline_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw symbol: rows whose close beat their open, and all other rows
    with both prices present, with the same report text."""
    return market.advance_decline_report(market.advance_decline(tables.quotes(spark, data_dir), key="symbol"))


def quote_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote row with +1 / -1 / null direction."""
    return market.price_direction(tables.quotes(spark, data_dir))


def all_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.all_price_ranges(tables.quotes(spark, data_dir))


def top_symbols_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_symbols_by_volume(tables.quotes(spark, data_dir), 10)


def top_volume_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_volume_days(tables.quotes(spark, data_dir), 5)


def exchange_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.exchange_volume_share(tables.quotes(spark, data_dir))


def distinct_symbols_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.distinct_symbols_per_date(tables.quotes(spark, data_dir))


def volume_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.volume_by_weekday(tables.quotes(spark, data_dir))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.volume_rollup(tables.quotes(spark, data_dir))


def volume_cube_exchange_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.volume_cube(tables.quotes(spark, data_dir))


def approx_distinct_symbols_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.approx_distinct_symbols_per_year(tables.quotes(spark, data_dir))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.approx_volume_quantiles(tables.quotes(spark, data_dir))


# Expected-result SQL (DuckDB dialect) stating what the jobs above return, over
# views named after the tables.

TOTAL_VOLUME_SQL = """
SELECT symbol, CAST(sum(volume) AS BIGINT) AS total_volume
FROM daily_quotes GROUP BY symbol
"""

VOLUME_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_volume ASC NULLS FIRST, symbol) AS BIGINT) AS rank,
       symbol, total_volume
FROM (SELECT coalesce(symbol, '') AS symbol, CAST(sum(volume) AS BIGINT) AS total_volume
      FROM daily_quotes GROUP BY symbol)
"""

# DuckDB prints these doubles as Java does while they stay between 0.001
# and 10,000,000 (true of prices in the data).
OPEN_RANGE_SQL = """
SELECT *, 'min: ' || CAST(min_price AS VARCHAR) || '   max: ' || CAST(max_price AS VARCHAR) AS report
FROM (SELECT symbol,
             min(CASE WHEN NOT isnan(open) THEN open END) AS min_price,
             max(CASE WHEN NOT isnan(open) THEN open END) AS max_price
      FROM daily_quotes GROUP BY symbol)
"""

HIGH_RANGE_SQL = """
SELECT *, 'min: ' || CAST(min_price AS VARCHAR) || '   max: ' || CAST(max_price AS VARCHAR) AS report
FROM (SELECT symbol,
             min(CASE WHEN NOT isnan(high) THEN high END) AS min_price,
             max(CASE WHEN NOT isnan(high) THEN high END) AS max_price
      FROM daily_quotes GROUP BY symbol)
"""

ADVANCE_DECLINE_SQL = """
SELECT date,
       CAST(count_if(open IS NOT NULL AND close IS NOT NULL AND NOT isnan(close)
                     AND NOT isnan(open) AND close > open) AS BIGINT) AS advances,
       CAST(count_if(open IS NOT NULL AND close IS NOT NULL AND NOT (NOT isnan(close)
                     AND NOT isnan(open) AND close > open)) AS BIGINT) AS declines,
       'inc: ' || CAST(count_if(open IS NOT NULL AND close IS NOT NULL AND NOT isnan(close)
                     AND NOT isnan(open) AND close > open) AS VARCHAR)
       || '   dec: ' || CAST(count_if(open IS NOT NULL AND close IS NOT NULL AND NOT (NOT isnan(close)
                     AND NOT isnan(open) AND close > open)) AS VARCHAR) AS report
FROM daily_quotes GROUP BY date
"""

ADVANCE_DECLINE_BY_SYMBOL_SQL = """
SELECT symbol,
       CAST(count_if(open IS NOT NULL AND close IS NOT NULL AND NOT isnan(close)
                     AND NOT isnan(open) AND close > open) AS BIGINT) AS advances,
       CAST(count_if(open IS NOT NULL AND close IS NOT NULL AND NOT (NOT isnan(close)
                     AND NOT isnan(open) AND close > open)) AS BIGINT) AS declines,
       'inc: ' || CAST(count_if(open IS NOT NULL AND close IS NOT NULL AND NOT isnan(close)
                     AND NOT isnan(open) AND close > open) AS VARCHAR)
       || '   dec: ' || CAST(count_if(open IS NOT NULL AND close IS NOT NULL AND NOT (NOT isnan(close)
                     AND NOT isnan(open) AND close > open)) AS VARCHAR) AS report
FROM daily_quotes GROUP BY symbol
"""

QUOTE_DIRECTION_SQL = """
SELECT *, CAST(CASE WHEN open IS NULL OR close IS NULL THEN NULL
                    WHEN NOT isnan(close) AND NOT isnan(open) AND close > open THEN 1
                    ELSE -1 END AS INTEGER) AS direction
FROM daily_quotes
"""

ALL_PRICE_RANGES_SQL = """
SELECT symbol,
  min(CASE WHEN NOT isnan(open) THEN open END) AS open_min,
  max(CASE WHEN NOT isnan(open) THEN open END) AS open_max,
  min(CASE WHEN NOT isnan(high) THEN high END) AS high_min,
  max(CASE WHEN NOT isnan(high) THEN high END) AS high_max,
  min(CASE WHEN NOT isnan(low) THEN low END) AS low_min,
  max(CASE WHEN NOT isnan(low) THEN low END) AS low_max,
  min(CASE WHEN NOT isnan(close) THEN close END) AS close_min,
  max(CASE WHEN NOT isnan(close) THEN close END) AS close_max,
  min(CASE WHEN NOT isnan(adj_close) THEN adj_close END) AS adj_close_min,
  max(CASE WHEN NOT isnan(adj_close) THEN adj_close END) AS adj_close_max
FROM daily_quotes GROUP BY symbol
"""

TOP_SYMBOLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, symbol) AS INTEGER) AS rank,
       symbol, total_volume
FROM (SELECT symbol, CAST(sum(volume) AS BIGINT) AS total_volume FROM daily_quotes
      WHERE symbol IS NOT NULL GROUP BY symbol HAVING sum(volume) IS NOT NULL)
ORDER BY total_volume DESC, symbol LIMIT 10
"""

TOP_VOLUME_DAYS_SQL = """
SELECT symbol, CAST(rank AS INTEGER) AS rank, date, day_volume FROM (
  SELECT symbol, date, day_volume,
         row_number() OVER (PARTITION BY symbol ORDER BY day_volume DESC, date) AS rank
  FROM (SELECT symbol, date, CAST(sum(volume) AS BIGINT) AS day_volume FROM daily_quotes
        WHERE symbol IS NOT NULL AND date IS NOT NULL GROUP BY symbol, date
        HAVING sum(volume) IS NOT NULL))
WHERE rank <= 5
"""

EXCHANGE_SHARE_SQL = """
SELECT date, exchange, volume,
       CASE WHEN sum(volume) OVER (PARTITION BY date) <> 0
            THEN volume / sum(volume) OVER (PARTITION BY date) END AS share
FROM (SELECT date, exchange, CAST(sum(volume) AS BIGINT) AS volume FROM daily_quotes
      WHERE date IS NOT NULL AND volume IS NOT NULL GROUP BY date, exchange)
"""

DISTINCT_SYMBOLS_SQL = """
SELECT date, count(DISTINCT symbol) AS symbols, count(*) AS quote_rows
FROM daily_quotes GROUP BY date
"""

VOLUME_BY_WEEKDAY_SQL = """
SELECT dayname(d) AS weekday, count(*) AS quote_rows, CAST(sum(volume) AS BIGINT) AS volume,
       avg(volume) AS mean_volume
FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}')
                      AND (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           OR regexp_full_match(date, '[0-9]{4}/[0-9]{2}/[0-9]{2}'))
                     THEN try_strptime(replace(date, '/', '-'), '%Y-%m-%d') END AS d
      FROM daily_quotes)
WHERE d IS NOT NULL GROUP BY 1
"""

_YEAR = """CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  OR regexp_full_match(date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
             THEN CAST(substr(date, 1, 4) AS INTEGER) END"""

VOLUME_ROLLUP_SQL = f"""
SELECT CAST(CASE grouping(exchange, year, symbol) WHEN 0 THEN 3 WHEN 1 THEN 2
                 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       exchange, year, symbol, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS quote_rows
FROM (SELECT *, {_YEAR} AS year FROM daily_quotes)
GROUP BY ROLLUP (exchange, year, symbol)
"""

VOLUME_CUBE_SQL = f"""
SELECT exchange, year, grouping(exchange) = 0 AS by_exchange, grouping(year) = 0 AS by_year,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS quote_rows
FROM (SELECT *, {_YEAR} AS year FROM daily_quotes)
GROUP BY CUBE (exchange, year)
"""
