"""Jobs over the landed quote feed: ingest, quarantine, upsert, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import tables
from ..operators import feed
from ..session import run_folder
from ..sources import feed_store


def ingest_quote_files(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Ingest the landed lines into a quote table with quarantine and a
    file ledger.  With the ``target`` of an earlier run, only new files are read."""
    target = target or run_folder(spark, "ingest")
    lines = tables.quote_lines(spark, data_dir)
    feed_store.ingest_lines(lines, target)
    return feed_store.read_ingested(spark, target)


def quote_line_rejects(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The lines that the ingest into ``target`` set aside, with the reason."""
    target = target or run_folder(spark, "ingest")
    feed_store.ingest_lines(tables.quote_lines(spark, data_dir), target)
    return feed_store.read_rejects(spark, target)


def quote_upsert_merge(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Current quote per (exchange, symbol, date), later files winning,
    kept as a persistent versioned table."""
    table = table or run_folder(spark, "current-quotes")
    feed_store.upsert_quotes(feed.accepted_lines(tables.quote_lines(spark, data_dir)), table)
    return feed_store.read_current(spark, table).select(
        *[c for c in feed.ACCEPTED_COLUMNS if c not in ("file_name", "line_no")],
        "file_name", "line_no",
    )


def quote_version_history(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every version of every quote with the files between which it was valid.
    With the ``target`` of an earlier run, only new files are loaded."""
    target = target or run_folder(spark, "quote-history")
    feed_store.load_versions(tables.quote_lines(spark, data_dir), target)
    return feed_store.read_versions(spark, target)


def feed_quality_by_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_quality(tables.quote_lines(spark, data_dir))


def monthly_trade_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each symbol's monthly trading figures changed after their first report."""
    return feed.monthly_restatements(tables.quote_lines(spark, data_dir))


# Expected-result SQL (DuckDB dialect) for the jobs above.

_CLASSIFY = r"""
WITH s AS (SELECT file_name, line_no, line,
                  regexp_replace(line, '\r$', '') AS t FROM quote_lines),
f AS (SELECT *, string_split(t, chr(9)) AS f FROM s),
c AS (SELECT *, len(f) AS n,
        CASE WHEN t = '' THEN 'blank'
             WHEN len(f) < 8 THEN 'too_few_fields'
             WHEN NOT (regexp_full_match(f[4], '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)')
                   AND regexp_full_match(f[5], '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)')
                   AND regexp_full_match(f[6], '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)')
                   AND regexp_full_match(f[7], '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)')
                   AND regexp_full_match(f[8], '[+-]?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL
                   AND (len(f) < 9 OR regexp_full_match(f[9], '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)')))
             THEN 'bad_number' END AS reason
      FROM f),
a AS (SELECT file_name, line_no, f[1] AS exchange, f[2] AS symbol, f[3] AS date,
             CAST(f[4] AS DOUBLE) AS open, CAST(f[5] AS DOUBLE) AS high, CAST(f[6] AS DOUBLE) AS low,
             CAST(f[7] AS DOUBLE) AS close, CAST(f[8] AS BIGINT) AS volume,
             CASE WHEN n >= 9 THEN CAST(f[9] AS DOUBLE) END AS adj_close
      FROM c WHERE reason IS NULL)
"""

INGEST_SQL = _CLASSIFY + "SELECT * FROM a"

REJECTS_SQL = _CLASSIFY + "SELECT file_name, line_no, line, reason FROM c WHERE reason IS NOT NULL"

UPSERT_SQL = _CLASSIFY + """
SELECT exchange, symbol, date, open, high, low, close, volume, adj_close, file_name, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY exchange, symbol, date
                               ORDER BY file_name DESC, line_no DESC) AS k FROM a)
WHERE k = 1
"""

VERSION_HISTORY_SQL = _CLASSIFY + """,
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY exchange, symbol, date, file_name ORDER BY line_no DESC) AS k FROM a) WHERE k = 1),
d AS (SELECT *, row_number() OVER w AS k2, {'o': open, 'h': high, 'l': low, 'c': close, 'v': volume, 'a': adj_close} AS q,
             lag({'o': open, 'h': high, 'l': low, 'c': close, 'v': volume, 'a': adj_close}) OVER w AS p
      FROM l WINDOW w AS (PARTITION BY exchange, symbol, date ORDER BY file_name))
SELECT exchange, symbol, date, row_number() OVER w AS version, open, high, low, close, volume, adj_close,
       file_name AS valid_from, lead(file_name) OVER w AS valid_to
FROM d WHERE k2 = 1 OR q IS DISTINCT FROM p
WINDOW w AS (PARTITION BY exchange, symbol, date ORDER BY file_name)
"""

FEED_QUALITY_SQL = _CLASSIFY + """
SELECT split_part(file_name, '/', 2) AS arrival_day, count(DISTINCT file_name) AS files,
       count(*) AS lines, count_if(reason IS NULL) AS accepted,
       count_if(reason IS NOT NULL) AS rejected,
       count_if(reason IS NULL AND regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND f[3] < split_part(file_name, '/', 2)) AS late
FROM c GROUP BY 1
"""

RESTATEMENTS_SQL = _CLASSIFY + """,
dated AS (SELECT *, split_part(file_name, '/', 2) <= CAST(last_day(CAST(try_strptime(date, '%Y-%m-%d') AS DATE)) AS VARCHAR) AS in_time
      FROM a WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL),
first_report AS (SELECT * FROM dated WHERE in_time QUALIFY row_number() OVER (PARTITION BY exchange, symbol, date ORDER BY file_name DESC, line_no DESC) = 1),
final_report AS (SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY exchange, symbol, date ORDER BY file_name DESC, line_no DESC) = 1)
SELECT l.symbol, substr(l.date, 1, 7) AS month,
       count(f.date) AS first_keys, CAST(coalesce(sum(f.volume), 0) AS BIGINT) AS first_volume,
       coalesce(sum(CASE WHEN NOT isnan(f.close) THEN f.close * f.volume END), 0) AS first_value,
       count(*) AS final_keys, CAST(sum(l.volume) AS BIGINT) AS final_volume,
       coalesce(sum(CASE WHEN NOT isnan(l.close) THEN l.close * l.volume END), 0) AS final_value,
       CAST(count_if(f.date IS NULL OR f.close <> l.close OR f.volume <> l.volume) AS BIGINT) AS restated_keys
FROM final_report l LEFT JOIN first_report f USING (exchange, symbol, date) GROUP BY 1, 2
"""
