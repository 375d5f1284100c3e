"""Versioned result folders: each complete write goes to ``<table>/v=<n>`` and is
then listed in a ledger beside it; the newest listed version is the table.

Writing version ``n`` again (a replayed stream batch) overwrites the same
folder, so replays are idempotent.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _ledger(table: str) -> str:
    return f"{table}-commits"


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> int | None:
    """Newest complete version (optionally only versions below ``before``)."""
    try:
        commits = spark.read.schema("version long").parquet(_ledger(table))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    if before is not None:
        commits = commits.where(F.col("version") < before)
    return commits.agg(F.max("version")).first()[0]


def version_path(table: str, version: int) -> str:
    return os.path.join(table, f"v={version}")


def write_version(df: DataFrame, table: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(table, version))
    df.sparkSession.range(version, version + 1, numPartitions=1).toDF("version").write.mode("append").parquet(_ledger(table))


def read_version(spark: SparkSession, table: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(table, version))


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    version = latest_version(spark, table)
    if version is None:
        raise ValueError(f"no complete version under {table}")
    return read_version(spark, table, version)
