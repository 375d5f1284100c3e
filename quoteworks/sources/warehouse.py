"""Warehouse catalog: scan tables, run SQL text, write bucketed tables.

SQL text goes to the caller's session unchanged (Spark SQL dialect); a
syntax error is raised to the caller.  Results stay distributed DataFrames;
``as_records`` streams rows to the caller one partition at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row of a catalog table."""
    return spark.table(name)


def select_query(spark: SparkSession, sql: str) -> DataFrame:
    """Run a caller's query and return its rows as a DataFrame."""
    return spark.sql(sql)


def as_records(df: DataFrame) -> Iterator[dict]:
    """Rows as column-name to value dicts, fetched partition by partition so
    the caller never holds the whole result."""
    for row in df.toLocalIterator():
        yield row.asDict(recursive=True)


def execute_statement(spark: SparkSession, sql: str) -> None:
    """Run one statement (DDL, insert) for its effect; commands run eagerly."""
    spark.sql(sql)


def execute_script(spark: SparkSession, statements: list[str]) -> None:
    for statement in statements:
        execute_statement(spark, statement)


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create the database if needed (at ``location`` when given)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")
    return name


def register_external(spark: SparkSession, table: str, path: str, fmt: str = "parquet") -> str:
    """(Re)define ``table`` as an external table over existing files; the
    data is not copied and dropping the table leaves the files alone."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING {fmt} LOCATION '{path}'")
    return table


def save_table(df: DataFrame, table: str) -> DataFrame:
    """Create or replace a managed table holding ``df``; a rerun replaces
    the rows instead of appending a second copy."""
    df.write.mode("overwrite").saveAsTable(table)
    return df.sparkSession.table(table)


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int,
                   one_file_per_bucket: bool = False) -> DataFrame:
    """Create or replace ``table`` bucketed by ``key`` into ``buckets``.

    Every task writes its rows into per-bucket files, so the write stays as
    parallel as the input even when one key holds a large share of rows; a
    bucket may then span several files, which readers combine.  Later
    grouping or joining on ``key`` reads the buckets without a shuffle.
    ``one_file_per_bucket`` first repartitions on the key with the bucket
    count (the same hash as the bucketing), giving one file per bucket; it
    suits small tables only, since each bucket is then written by one task.
    """
    if one_file_per_bucket:
        df = df.repartition(buckets, key)
    (
        df.write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .saveAsTable(table)
    )
    return df.sparkSession.table(table)
