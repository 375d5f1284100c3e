"""Readers for the columnar tables of a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; scans prune columns and push filters down."""
    return spark.read.parquet(table_path(data_dir, name))


def quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_quotes")


def quote_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_lines")


def dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dividends")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raters")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genres")


def occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "occupations")
