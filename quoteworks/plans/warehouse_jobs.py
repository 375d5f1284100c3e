"""Warehouse jobs: quote tables in the catalog, SQL over them, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from .. import tables
from ..functions.dates import year_of
from ..schemas import QUOTE_COLUMNS, QUOTE_SCHEMA
from ..session import run_folder, shared_folder
from ..sources import warehouse

DATABASE = "quoteworks"

# The query the SQL client runs in the select job.
EXCHANGE_SUMMARY_QUERY = (
    "SELECT exchange, count(*) AS quote_rows, count(DISTINCT symbol) AS symbols, "
    "sum(volume) AS volume FROM quotes GROUP BY exchange"
)

# The statements of the execute job, run in order for their effect.
BIG_MOVERS_STATEMENTS = [
    "DROP TABLE IF EXISTS big_movers",
    "CREATE TABLE big_movers (symbol STRING, total_volume BIGINT)",
    "INSERT INTO big_movers SELECT symbol, sum(volume) FROM quotes WHERE symbol IS NOT NULL "
    "GROUP BY symbol HAVING sum(volume) >= 1000000000",
]


def job_database(spark: SparkSession) -> str:
    """The jobs' database; on a session without a shared metastore it lives
    in the shared folder so its managed tables sit beside other job output."""
    return warehouse.ensure_database(spark, DATABASE, f"{shared_folder(spark)}/{DATABASE}.db")


def register_quotes(spark: SparkSession, data_dir: str, name: str = "quotes") -> str:
    """The quote table as an external catalog table over the data folder."""
    table = f"{job_database(spark)}.{name}"
    return warehouse.register_external(spark, table, tables.table_path(data_dir, "daily_quotes"))


def warehouse_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the warehouse table ``bigleaf`` (the quote table)."""
    return warehouse.scan_table(spark, register_quotes(spark, data_dir, "bigleaf"))


def warehouse_quotes_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quotes into a managed catalog table, then select it back."""
    table = f"{job_database(spark)}.quote_table"
    warehouse.save_table(tables.quotes(spark, data_dir).select(*QUOTE_COLUMNS), table)
    return warehouse.select_query(spark, f"SELECT * FROM {table}")


def _in_job_database(spark: SparkSession, fn):
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(job_database(spark))
    try:
        return fn()
    finally:
        spark.catalog.setCurrentDatabase(previous)


def sql_select_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-exchange summary through the SQL client over table ``quotes``."""
    register_quotes(spark, data_dir, "quotes")
    return _in_job_database(spark, lambda: warehouse.select_query(spark, EXCHANGE_SUMMARY_QUERY))


def sql_statement_execute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``big_movers`` with DDL and insert statements, then read it."""
    register_quotes(spark, data_dir, "quotes")
    _in_job_database(spark, lambda: warehouse.execute_script(spark, BIG_MOVERS_STATEMENTS))
    return warehouse.scan_table(spark, f"{DATABASE}.big_movers")


def bucketed_quotes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quotes as a table bucketed by symbol into 16 buckets."""
    table = f"{job_database(spark)}.quotes_by_symbol"
    return warehouse.write_bucketed(
        tables.quotes(spark, data_dir).select(*QUOTE_COLUMNS), table, "symbol", 16
    )


EXPORT_SCHEMA = StructType(QUOTE_SCHEMA.fields + [StructField("year", IntegerType())])


def export_partitioned(quotes: DataFrame, path: str) -> None:
    """Write the quotes partitioned by exchange and year (null years in the
    default partition), replacing an earlier export at ``path``."""
    (
        quotes.select(*QUOTE_COLUMNS, year_of(F.col("date")).alias("year"))
        # a folder's rows meet in few tasks, and Spark splits the large ones
        .hint("rebalance", "exchange", "year")
        .write.mode("overwrite")
        .partitionBy("exchange", "year")
        .parquet(path)
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPORT_SCHEMA).parquet(path).select(*QUOTE_COLUMNS, "year")


def quotes_partitioned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    path = run_folder(spark, "quotes-export")
    quotes = tables.quotes(spark, data_dir)
    export_partitioned(quotes, path)
    return read_export(spark, path)


# Expected-result SQL (DuckDB dialect) for the jobs above.

SCAN_SQL = "SELECT * FROM daily_quotes"

SELECT_QUERY_SQL = """
SELECT exchange, count(*) AS quote_rows, count(DISTINCT symbol) AS symbols,
       CAST(sum(volume) AS BIGINT) AS volume
FROM daily_quotes GROUP BY exchange
"""

BIG_MOVERS_SQL = """
SELECT symbol, CAST(sum(volume) AS BIGINT) AS total_volume FROM daily_quotes
WHERE symbol IS NOT NULL GROUP BY symbol HAVING sum(volume) >= 1000000000
"""

EXPORT_SQL = """
SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 OR regexp_full_match(date, '[0-9]{4}/[0-9]{2}/[0-9]{2}')
               THEN CAST(substr(date, 1, 4) AS INTEGER) END AS year
FROM daily_quotes
"""
