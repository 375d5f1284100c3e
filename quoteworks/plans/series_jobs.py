"""Jobs over the per-symbol daily close series, quality checks and dividends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import tables
from ..operators import dividends as div
from ..operators import performance, quality, series
from ..session import run_folder


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.daily_returns(tables.quotes(spark, data_dir))


def moving_average_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.moving_average_close(tables.quotes(spark, data_dir), 20)


def breadth_vs_prev_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.breadth_vs_prev_close(tables.quotes(spark, data_dir))


def advance_decline_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.advance_decline_line(tables.quotes(spark, data_dir))


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.return_volatility(tables.quotes(spark, data_dir))


def new_high_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.new_high_counts(tables.quotes(spark, data_dir), 250)


def monthly_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.monthly_ohlc(tables.quotes(spark, data_dir))


def beta_to_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.beta_to_benchmark(tables.quotes(spark, data_dir), "ZQX")


def rolling_beta_250(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beta to the benchmark symbol over a trailing 250-point window."""
    return series.rolling_beta(tables.quotes(spark, data_dir), "ZQX", 250)


def total_return_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily returns that include dividends."""
    return series.total_return_series(tables.quotes(spark, data_dir), tables.dividends(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deepest fall of each symbol from an earlier peak, and when it was made good."""
    return performance.max_drawdown(tables.quotes(spark, data_dir))


def dividend_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean return on the trading days around dividend payments."""
    return performance.dividend_event_study(tables.quotes(spark, data_dir), tables.dividends(spark, data_dir))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly return of last year's winners beside that of the whole market."""
    return performance.momentum_backtest(tables.quotes(spark, data_dir))


def market_index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily index of the whole market with equal weights at the start of each quarter."""
    return performance.market_index_levels(tables.quotes(spark, data_dir))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.missing_trading_days(tables.quotes(spark, data_dir))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.symbol_coverage(tables.quotes(spark, data_dir))


def quote_sanity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking a consistency rule, written to a validation table."""
    path = run_folder(spark, "quote-validation")
    quality.sanity_problems(tables.quotes(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def duplicate_quote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_quote_rows(tables.quotes(spark, data_dir))


def quote_clean_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, deduplicated quotes, written as a table."""
    path = run_folder(spark, "clean-quotes")
    quality.clean_quotes(tables.quotes(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def symbol_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.symbol_case_variants(tables.quotes(spark, data_dir))


def dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return div.dividend_yield(tables.dividends(spark, data_dir), tables.quotes(spark, data_dir))


def annual_dividend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return div.annual_dividend_totals(tables.dividends(spark, data_dir))


def dividends_without_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return div.dividends_without_quotes(
        tables.dividends(spark, data_dir), tables.quotes(spark, data_dir)
    )


# Expected-result SQL (DuckDB dialect) for the jobs above.

_ISO = "regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"

DAILY_SERIES_SQL = f"""
SELECT symbol, date, avg(CASE WHEN NOT isnan(close) THEN close END) AS close
FROM (SELECT DISTINCT * FROM daily_quotes WHERE symbol IS NOT NULL AND {_ISO})
GROUP BY symbol, date HAVING avg(CASE WHEN NOT isnan(close) THEN close END) IS NOT NULL
"""

DAILY_RETURNS_SQL = f"""
SELECT symbol, date, close, prev_date, prev_close,
       CASE WHEN prev_close <> 0 THEN close / prev_close - 1 END AS daily_return
FROM (SELECT *, lag(date) OVER w AS prev_date, lag(close) OVER w AS prev_close
      FROM ({DAILY_SERIES_SQL}) WINDOW w AS (PARTITION BY symbol ORDER BY date))
"""

MOVING_AVERAGE_SQL = f"""
SELECT symbol, date, close,
       CAST(count(*) OVER w AS INTEGER) AS window_size, avg(close) OVER w AS ma20
FROM ({DAILY_SERIES_SQL})
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

BREADTH_SQL = f"""
SELECT date, count_if(close > prev) AS advances, count_if(close < prev) AS declines,
       count_if(close = prev) AS unchanged
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY date) AS prev
      FROM ({DAILY_SERIES_SQL}))
WHERE prev IS NOT NULL GROUP BY date
"""

_UP = "(open IS NOT NULL AND close IS NOT NULL AND NOT isnan(close) AND NOT isnan(open) AND close > open)"
_BOTH = "(open IS NOT NULL AND close IS NOT NULL)"

AD_LINE_SQL = f"""
SELECT date, advances, declines,
       CAST(sum(advances - declines) OVER (ORDER BY date) AS BIGINT) AS ad_line
FROM (SELECT date, CAST(count_if({_UP}) AS BIGINT) AS advances,
             CAST(count_if({_BOTH} AND NOT {_UP}) AS BIGINT) AS declines
      FROM daily_quotes WHERE {_ISO} GROUP BY date)
"""

VOLATILITY_SQL = f"""
SELECT symbol, count(daily_return) AS n_returns, avg(daily_return) AS mean_return,
       stddev_samp(daily_return) AS volatility
FROM ({DAILY_RETURNS_SQL}) WHERE daily_return IS NOT NULL GROUP BY symbol
"""

NEW_HIGHS_SQL = f"""
SELECT date, count_if(close > hi) AS new_highs, count_if(close < lo) AS new_lows
FROM (SELECT *, max(close) OVER w AS hi, min(close) OVER w AS lo FROM ({DAILY_SERIES_SQL})
      WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING))
WHERE hi IS NOT NULL GROUP BY date
"""

MONTHLY_OHLC_SQL = f"""
WITH d AS (
  SELECT symbol, date, avg(CASE WHEN NOT isnan(open) THEN open END) AS o,
         avg(CASE WHEN NOT isnan(close) THEN close END) AS c,
         max(CASE WHEN NOT isnan(high) THEN high END) AS h,
         min(CASE WHEN NOT isnan(low) THEN low END) AS l,
         sum(volume) AS v
  FROM (SELECT DISTINCT * FROM daily_quotes WHERE symbol IS NOT NULL AND {_ISO})
  GROUP BY symbol, date)
SELECT symbol, substr(date, 1, 7) AS month,
       arg_min(o, date) FILTER (WHERE o IS NOT NULL) AS open,
       max(h) AS high, min(l) AS low,
       arg_max(c, date) FILTER (WHERE c IS NOT NULL) AS close,
       CAST(sum(v) AS BIGINT) AS volume, count(*) AS days
FROM d GROUP BY symbol, substr(date, 1, 7)
"""

BETA_SQL = f"""
WITH r AS (SELECT * FROM ({DAILY_RETURNS_SQL}) WHERE daily_return IS NOT NULL),
p AS (SELECT s.symbol, s.daily_return AS x, b.daily_return AS y
      FROM r s JOIN r b ON s.date = b.date AND b.symbol = 'ZQX' WHERE s.symbol <> 'ZQX'),
a AS (SELECT symbol, count(*) AS n_common, covar_samp(x, y) AS cv, var_samp(x) AS vx,
             var_samp(y) AS vy FROM p GROUP BY symbol)
SELECT symbol, n_common,
       CASE WHEN n_common >= 2 AND vx > 0 AND vy > 0 THEN cv / sqrt(vx * vy) END AS correlation,
       CASE WHEN n_common >= 2 AND vx > 0 AND vy > 0 THEN cv / vy END AS beta
FROM a
"""

ROLLING_BETA_SQL = f"""
WITH r AS (SELECT * FROM ({DAILY_RETURNS_SQL}) WHERE daily_return IS NOT NULL),
p AS (SELECT s.symbol, s.date, s.daily_return AS x, b.daily_return AS y
      FROM r s JOIN r b ON s.date = b.date AND b.symbol = 'ZQX' WHERE s.symbol <> 'ZQX')
SELECT symbol, date, CAST(count(*) OVER w AS INTEGER) AS window_size,
       CASE WHEN min(x) OVER w < max(x) OVER w AND min(y) OVER w < max(y) OVER w
            THEN covar_samp(x, y) OVER w / var_samp(y) OVER w END AS beta
FROM p WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 249 PRECEDING AND CURRENT ROW)
"""

TOTAL_RETURN_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM dividends
           WHERE symbol IS NOT NULL AND {_ISO} AND dividends IS NOT NULL AND NOT isnan(dividends)),
t AS (SELECT r.symbol, r.date, r.close, r.prev_close,
             CASE WHEN r.prev_date IS NOT NULL THEN coalesce(sum(d.dividends), 0) END AS dividend
      FROM ({DAILY_RETURNS_SQL}) r LEFT JOIN d
      ON d.symbol = r.symbol AND d.date <= r.date AND d.date > r.prev_date
      GROUP BY r.symbol, r.date, r.close, r.prev_close, r.prev_date)
SELECT *, CASE WHEN prev_close <> 0 THEN (close + dividend) / prev_close - 1 END AS total_return FROM t
"""

DRAWDOWN_SQL = f"""
WITH s AS (SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY date) AS peak FROM ({DAILY_SERIES_SQL}) WHERE close > 0),
t AS (SELECT symbol, min(close / peak - 1) AS fall FROM s GROUP BY symbol),
d AS (SELECT s.symbol, t.fall, min(s.date) AS trough, arg_min(s.peak, s.date) AS peak
      FROM s JOIN t ON s.symbol = t.symbol AND s.close / s.peak - 1 = t.fall GROUP BY s.symbol, t.fall)
SELECT symbol, fall AS max_drawdown,
       CASE WHEN fall < 0 THEN (SELECT max(date) FROM s WHERE s.symbol = d.symbol AND date < trough AND close = d.peak) END AS peak_date,
       CASE WHEN fall < 0 THEN trough END AS trough_date,
       CASE WHEN fall < 0 THEN (SELECT min(date) FROM s WHERE s.symbol = d.symbol AND date > trough AND close >= d.peak) END AS recovery_date
FROM d
"""

EVENT_STUDY_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n, avg(daily_return) OVER (PARTITION BY date) AS market
           FROM ({DAILY_RETURNS_SQL})),
e AS (SELECT r.symbol, r.n FROM r JOIN (SELECT DISTINCT symbol, date FROM dividends WHERE dividends IS NOT NULL) USING (symbol, date))
SELECT CAST(k AS INTEGER) AS "offset", count(daily_return) AS events, avg(daily_return) AS mean_return, avg(daily_return - market) AS mean_excess
FROM range(-5, 6) o(k) LEFT JOIN (SELECT r.n - e.n AS away, r.daily_return, r.market FROM e JOIN r USING (symbol)) ON away = k
GROUP BY k
"""

MOMENTUM_SQL = f"""
WITH m AS (SELECT symbol, month, close, CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) AS n
           FROM ({MONTHLY_OHLC_SQL}) WHERE close > 0),
c AS (SELECT m.month, m.close / p.close - 1 AS r, row_number() OVER (PARTITION BY m.month ORDER BY p.close / b.close DESC, m.symbol) AS place,
             count(*) OVER (PARTITION BY m.month) AS candidates
      FROM m JOIN m p ON p.symbol = m.symbol AND p.n = m.n - 1 JOIN m b ON b.symbol = m.symbol AND b.n = m.n - 13)
SELECT month, candidates, CAST(ceil(candidates / 10) AS BIGINT) AS held,
       avg(r) FILTER (place <= ceil(candidates / 10)) AS portfolio_return, avg(r) AS market_return
FROM c GROUP BY month, candidates
"""

MARKET_INDEX_SQL = f"""
WITH p AS (SELECT symbol, date, close, year(day) * 4 + quarter(day) AS q
           FROM (SELECT *, try_strptime(date, '%Y-%m-%d') AS day FROM ({DAILY_SERIES_SQL}))
           WHERE day IS NOT NULL AND close > 0 AND isfinite(close)),
b AS (SELECT symbol, q + 1 AS q, max_by(close, date) AS base FROM p GROUP BY symbol, q),
d AS (SELECT DISTINCT date, q FROM p),
x AS (SELECT d.date, d.q, b.symbol, b.base, max_by(p.close, p.date) AS price
      FROM d JOIN b USING (q) LEFT JOIN p ON p.symbol = b.symbol AND p.q = d.q AND p.date <= d.date
      GROUP BY d.date, d.q, b.symbol, b.base),
m AS (SELECT d.date, d.q, count(x.symbol) AS constituents, coalesce(avg(coalesce(price, base) / base), 1) AS growth
      FROM d LEFT JOIN x USING (date) GROUP BY d.date, d.q),
e AS (SELECT q, max_by(growth, date) AS growth FROM m GROUP BY q)
SELECT date, constituents, 100 * growth * coalesce((SELECT product(e.growth) FROM e WHERE e.q < m.q), 1) AS level FROM m
"""

MISSING_DAYS_SQL = f"""
WITH d AS (SELECT DISTINCT symbol, try_strptime(date, '%Y-%m-%d')::DATE AS day FROM daily_quotes
           WHERE symbol IS NOT NULL AND {_ISO}),
s AS (SELECT symbol, min(day) AS f, max(day) AS l, count(*) AS present,
             count_if(isodow(day) <= 5) AS pw FROM d WHERE day IS NOT NULL GROUP BY symbol)
SELECT symbol, strftime(f, '%Y-%m-%d') AS first_date, strftime(l, '%Y-%m-%d') AS last_date,
       present,
       CAST((SELECT count(*) FROM generate_series(f, l, INTERVAL 1 DAY) g(x)
             WHERE isodow(x) <= 5) - pw AS BIGINT) AS missing
FROM s
"""

SYMBOL_COVERAGE_SQL = f"""
WITH g AS (SELECT exchange, symbol, date, open, high, low, close, volume, adj_close,
                  count(*) AS copies
           FROM daily_quotes WHERE symbol IS NOT NULL
           GROUP BY ALL)
SELECT symbol, min(CASE WHEN {_ISO} THEN date END) AS first_date,
       max(CASE WHEN {_ISO} THEN date END) AS last_date,
       count(DISTINCT CASE WHEN {_ISO} THEN date END) AS dates,
       CAST(sum(copies) AS BIGINT) AS quote_rows, CAST(sum(copies - 1) AS BIGINT) AS repeat_rows
FROM g GROUP BY symbol
"""

DUPLICATE_ROWS_SQL = """
SELECT exchange, symbol, date, open, high, low, close, volume, adj_close, count(*) AS copies
FROM daily_quotes GROUP BY ALL HAVING count(*) >= 2
"""

SYMBOL_VARIANTS_SQL = """
SELECT upper(trim(symbol, ' \t\n\r\x0b\f')) AS norm_symbol, list_sort(list(DISTINCT symbol)) AS variants,
       count(*) AS quote_rows
FROM daily_quotes WHERE symbol IS NOT NULL AND upper(trim(symbol, ' \t\n\r\x0b\f')) <> ''
GROUP BY 1 HAVING count(DISTINCT symbol) >= 2
"""

DIVIDEND_YIELD_SQL = """
WITH p AS (SELECT DISTINCT * FROM dividends WHERE dividends IS NOT NULL),
c AS (SELECT symbol, date, avg(close) AS close FROM
        (SELECT DISTINCT symbol, date, close FROM daily_quotes
         WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0)
      GROUP BY symbol, date)
SELECT p.exchange, p.symbol, p.date, p.dividends, c.close, p.dividends / c.close AS yield
FROM p LEFT JOIN c ON p.symbol = c.symbol AND p.date = c.date
"""

ANNUAL_DIVIDENDS_SQL = """
SELECT symbol, CAST(substr(date, 1, 4) AS INTEGER) AS year, count(*) AS payments,
       sum(dividends) AS total
FROM (SELECT DISTINCT * FROM dividends WHERE symbol IS NOT NULL AND dividends IS NOT NULL
      AND (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           OR regexp_full_match(date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')))
GROUP BY 1, 2
"""

DIVIDENDS_WITHOUT_QUOTES_SQL = """
SELECT * FROM dividends d WHERE symbol IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM daily_quotes q WHERE q.symbol = d.symbol)
"""

_U = "CASE WHEN NOT isnan({0}) THEN {0} END"

SANITY_SQL = f"""
SELECT * FROM (
  SELECT exchange, symbol, date, open, high, low, close, volume, adj_close,
    list_filter([
      CASE WHEN symbol IS NULL OR symbol = '' THEN 'symbol_missing' END,
      CASE WHEN NOT (symbol IS NULL OR symbol = '')
                AND NOT regexp_full_match(symbol, '[A-Z]{{1,5}}(\\.[A-Z]{{1,2}})?')
           THEN 'symbol_form' END,
      CASE WHEN date IS NULL OR NOT {_ISO} OR try_strptime(date, '%Y-%m-%d') IS NULL
           THEN 'date_form' END,
      CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR adj_close IS NULL
             OR isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR isnan(adj_close)
           THEN 'price_missing' END,
      CASE WHEN coalesce({_U.format('open')} <= 0, false) OR coalesce({_U.format('high')} <= 0, false)
             OR coalesce({_U.format('low')} <= 0, false) OR coalesce({_U.format('close')} <= 0, false)
             OR coalesce({_U.format('adj_close')} <= 0, false)
           THEN 'price_nonpositive' END,
      CASE WHEN coalesce({_U.format('high')} < {_U.format('low')}, false) THEN 'high_below_low' END,
      CASE WHEN {_U.format('open')} IS NOT NULL AND {_U.format('high')} IS NOT NULL
             AND {_U.format('low')} IS NOT NULL AND {_U.format('close')} IS NOT NULL
             AND (open < low OR open > high OR close < low OR close > high)
           THEN 'outside_range' END,
      CASE WHEN volume IS NULL THEN 'volume_missing' END,
      CASE WHEN volume < 0 THEN 'volume_negative' END
    ], lambda x: x IS NOT NULL) AS problems
  FROM daily_quotes)
WHERE len(problems) > 0
"""

CLEAN_DEDUP_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT exchange, upper(trim(symbol, ' \t\n\r\x0b\f')) AS symbol,
         CAST(CASE WHEN {_ISO} OR regexp_full_match(date, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}')
                   THEN try_strptime(replace(date, '/', '-'), '%Y-%m-%d') END AS DATE) AS date,
         {_U.format('open')} AS open, {_U.format('high')} AS high, {_U.format('low')} AS low,
         {_U.format('close')} AS close, volume, {_U.format('adj_close')} AS adj_close
  FROM daily_quotes)
WHERE symbol IS NOT NULL AND symbol <> '' AND date IS NOT NULL
"""
