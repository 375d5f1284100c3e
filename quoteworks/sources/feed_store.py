"""Restart-safe storage for the feed ingest, the upserted quote table and the
history of quotes.

Each ingest batch parses its lines once and writes them in one job to
``lines/batch=<n>/outcome=accepted|rejected``; a ledger of processed file
names is appended last and is the commit.  Readers only see batches named in the ledger, a rerun skips
files already in it, and a run that stopped before its commit rewrites the
same batch folder instead of adding a second copy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from . import versioned
from ..operators.feed import ACCEPTED_COLUMNS, VERSION_COLUMNS, accepted_lines, classified_lines, current_quotes, quote_versions
from ..schemas import QUOTE_COLUMNS

VERSION_KINDS = {"version": "bigint", "volume": "bigint", **dict.fromkeys(["exchange", "symbol", "date", "valid_from", "valid_to"], "string")}


def _ledger(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.parquet(os.path.join(target, "_ledger"))
    except AnalysisException:
        return None


def committed_batches(spark: SparkSession, target: str) -> list[int]:
    ledger = _ledger(spark, target)
    if ledger is None:
        return []
    # one small value per ingest run, not per file or line
    return sorted(r[0] for r in ledger.select("batch").distinct().collect())


def _new_lines(lines: DataFrame, target: str) -> tuple[DataFrame, int]:
    """Lines of the files that are not in the ledger, and the number of their batch."""
    ledger = _ledger(lines.sparkSession, target)
    done = committed_batches(lines.sparkSession, target)
    if ledger is not None:
        lines = lines.join(ledger.select("file_name"), "file_name", "left_anti")
    return lines, (done[-1] + 1) if done else 1


def _commit(files: DataFrame, target: str, batch: int) -> None:
    files.withColumn("batch", F.lit(batch)).write.mode("append").parquet(os.path.join(target, "_ledger"))


def ingest_lines(lines: DataFrame, target: str) -> int | None:
    """Parse the lines of files not yet in the ledger, append accepted rows
    and quarantined rejects as one new batch, then commit the batch's file
    names.  Returns the batch number, or None when nothing was new."""
    todo, batch = _new_lines(lines, target)
    files = todo.select("file_name").distinct()
    if files.isEmpty():
        return None
    (
        classified_lines(todo)
        .write.mode("overwrite")
        .partitionBy("outcome")
        .parquet(os.path.join(target, "lines", f"batch={batch}"))
    )
    _commit(files, target, batch)
    return batch


def _read_batches(spark: SparkSession, target: str, outcome: str, columns: list[str]) -> DataFrame:
    batches = committed_batches(spark, target)
    if not batches:
        raise ValueError(f"nothing ingested into {target}")
    lines = spark.read.parquet(os.path.join(target, "lines"))
    # both filters prune partition folders: committed batches, one outcome
    return lines.where(F.col("batch").isin(batches) & (F.col("outcome") == outcome)).select(*columns)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return _read_batches(spark, target, "accepted", ACCEPTED_COLUMNS)


def read_rejects(spark: SparkSession, target: str) -> DataFrame:
    return _read_batches(spark, target, "rejected", ["file_name", "line_no", "line", "reason"])


def upsert_quotes(accepted: DataFrame, table: str, version: int | None = None) -> int:
    """Merge accepted rows into the current quote table at ``table``.

    Each merge writes a complete new version from the newest earlier version
    plus the batch.  Merging is a keyed max, so re-merging a processed file,
    or replaying a merge under the same ``version``, changes nothing.
    """
    spark = accepted.sparkSession
    if version is None:
        version = (versioned.latest_version(spark, table) or 0) + 1
    previous = versioned.latest_version(spark, table, before=version)
    merged = accepted.select(*ACCEPTED_COLUMNS)
    if previous is not None:
        merged = versioned.read_version(spark, table, previous).select(*ACCEPTED_COLUMNS).unionByName(merged)
    versioned.write_version(current_quotes(merged), table, version)
    return version


def read_current(spark: SparkSession, table: str) -> DataFrame:
    return versioned.read_latest(spark, table)


def load_versions(lines: DataFrame, target: str) -> int | None:
    """Add the lines of new files to the history of quotes kept at ``target``.

    One load closes the versions that the new files end and opens their
    successors.  Closed versions are only ever added; the open ones, one for each
    quote, are written anew.  Both become visible together when the load's files enter the
    ledger, so a load that stopped half-way can simply be run again.  Returns the
    number of the load, or None when no file was new.

    Files must be loaded in the order of their names, in any number at a
    time: a new file that sorts before a loaded one is an error.
    """
    spark = lines.sparkSession
    todo, batch = _new_lines(lines, target)
    files = todo.select("file_name").distinct()
    first = files.agg(F.min("file_name")).first()[0]
    if first is None:
        return None
    latest = None
    if batch > 1:
        last = _ledger(spark, target).agg(F.max("file_name")).first()[0]
        if first < last:
            raise ValueError(f"{first} comes before {last}, which is already part of the history")
        latest = _versions(spark, target).where((F.col("batch") == batch - 1) & (F.col("state") == "open"))
    versions = quote_versions(accepted_lines(todo), latest)
    state = F.when(F.col("valid_to").isNull(), "open").otherwise("closed")
    versions.withColumn("state", state).write.mode("overwrite").partitionBy("state").parquet(
        os.path.join(target, "versions", f"batch={batch}"))
    _commit(files, target, batch)
    return batch


def _versions(spark: SparkSession, target: str) -> DataFrame:
    kinds = ", ".join(f"{c} {VERSION_KINDS.get(c, 'double')}" for c in VERSION_COLUMNS)
    return spark.read.schema(f"{kinds}, batch int, state string").parquet(os.path.join(target, "versions"))


def read_versions(spark: SparkSession, target: str) -> DataFrame:
    """All versions of all quotes: the closed ones of every load and the open ones of the last."""
    done = committed_batches(spark, target)
    if not done:
        raise ValueError(f"no quotes loaded into {target}")
    closed = (F.col("state") == "closed") & (F.col("batch") <= done[-1])
    return _versions(spark, target).where(closed | (F.col("batch") == done[-1])).select(*VERSION_COLUMNS)


def quotes_known_after(versions: DataFrame, file_name: str) -> DataFrame:
    """The quotes as they stood when ``file_name`` had been loaded."""
    known = (F.col("valid_from") <= file_name) & (F.col("valid_to").isNull() | (F.col("valid_to") > file_name))
    return versions.where(known).select(*QUOTE_COLUMNS)
