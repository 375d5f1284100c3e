"""Streaming jobs over the landed quote feed."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import is_iso_form
from ..operators.feed import accepted_lines, arrival_day, classify_lines, rejected_lines
from ..operators.market import direction
from ..schemas import FEED_LINE_SCHEMA
from ..sources import feed_store, versioned

DEFAULT_TRIGGER = {"availableNow": True}


def feed_line_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """Landed feed files (Parquet of file_name, line_no, line) as a stream,
    read with an explicit schema; ``landing`` may be a glob."""
    reader = spark.readStream.schema(FEED_LINE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def start_ingest(spark: SparkSession, landing: str, target: str, checkpoints: str,
                 trigger: dict | None = None, max_files: int | None = None) -> list[StreamingQuery]:
    """Parse landed lines continuously: accepted rows are appended to
    ``target/quotes`` and rejected lines, with reasons, to
    ``target/rejects``.  Both use the file sink, whose commit log makes each
    file's rows appear exactly once across restarts."""
    lines = feed_line_stream(spark, landing, max_files)
    accepted = _start(
        accepted_lines(lines).writeStream.format("parquet").option("path", f"{target}/quotes"),
        os.path.join(checkpoints, "quotes"), trigger,
    )
    rejects = _start(
        rejected_lines(lines).writeStream.format("parquet").option("path", f"{target}/rejects"),
        os.path.join(checkpoints, "rejects"), trigger,
    )
    return [accepted, rejects]


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/quotes")


def read_rejected(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/rejects")


def start_volume_totals(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Running volume total and line count per raw symbol over every
    accepted line.  The aggregate lives in the query's state store; each
    batch writes the complete totals as a new version of ``table``."""
    totals = (
        accepted_lines(feed_line_stream(spark, landing, max_files))
        .groupBy("symbol")
        .agg(F.sum("volume").alias("total_volume"), F.count(F.lit(1)).alias("lines"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        versioned.write_version(batch, table, batch_id + 1)

    return _start(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, trigger)


def totals_of_current(current: DataFrame) -> DataFrame:
    return current.groupBy("symbol").agg(
        F.sum("volume").alias("total_volume"), F.count(F.lit(1)).alias("keys")
    )


def start_current_volume_totals(spark: SparkSession, landing: str, table: str, totals: str,
                                checkpoint: str, trigger: dict | None = None,
                                max_files: int | None = None) -> StreamingQuery:
    """Each batch of accepted lines is upserted into the current quote table
    (later file wins per exchange, symbol and date) and the per-symbol totals
    are rebuilt from that table, so a correction replaces a volume instead
    of adding to it.  Versions are keyed by batch id, so a replayed batch
    rewrites the same versions."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = feed_store.upsert_quotes(batch, table, batch_id + 1)
        current = versioned.read_version(spark, table, version)
        versioned.write_version(totals_of_current(current), totals, batch_id + 1)

    lines = accepted_lines(feed_line_stream(spark, landing, max_files))
    return _start(lines.writeStream.foreachBatch(merge), checkpoint, trigger)


def start_advance_decline(spark: SparkSession, landing: str, table: str, checkpoint: str,
                          late_days: int = 10, trigger: dict | None = None,
                          max_files: int | None = None) -> StreamingQuery:
    """Advances and declines per trade date, dropping lines dated more than
    ``late_days`` before the latest date of earlier arrival days.

    The cut depends on the arrival days alone, so a batch may hold one day, many
    or part of one.  The latest date of every arrival day is kept beside the counts, as is the
    number of lines dropped, see :func:`late_lines`.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        lines = classify_lines(batch).where(F.col("reason").isNull())
        opened, closed = (F.get("_f", F.lit(i)).try_cast("double") for i in (3, 6))
        day = F.coalesce(arrival_day(F.col("file_name")), F.lit(""))
        dated = lines.select(day.alias("arrival_day"), F.get("_f", F.lit(2)).alias("date"), direction(opened, closed).alias("d"))
        arrived = dated.where(is_iso_form(F.col("date")) & F.try_to_date("date", "yyyy-MM-dd").isNotNull()).groupBy("arrival_day", "date").agg(
            F.count_if(F.col("d") == 1).alias("advances"), F.count_if(F.col("d") == -1).alias("declines"))
        # one row per arrival day and date, written before its uses
        versioned.write_version(arrived, f"{table}-batches", version)
        arrived = versioned.read_version(spark, f"{table}-batches", version)

        earlier = versioned.latest_version(spark, table, before=version)
        days = arrived.select("arrival_day", F.col("date").alias("latest"))
        if earlier is not None:
            days = days.unionByName(versioned.read_version(spark, f"{table}-days", earlier).select("arrival_day", "latest"))
        days = days.groupBy("arrival_day").agg(F.max("latest").alias("latest"))
        before = Window.orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, -1)  # one row per arrival day
        cut = F.date_sub(F.max("latest").over(before).cast("date"), late_days).cast("string")
        versioned.write_version(days.withColumn("cut", cut), f"{table}-days", version)

        cuts = versioned.read_version(spark, f"{table}-days", version).select("arrival_day", "cut")
        counts = arrived.join(cuts, "arrival_day").where(~_late()).select("date", "advances", "declines")
        if earlier is not None:
            counts = counts.unionByName(versioned.read_version(spark, table, earlier))
        merged = counts.groupBy("date").agg(F.sum("advances").alias("advances"), F.sum("declines").alias("declines"))
        versioned.write_version(merged, table, version)

    return _start(feed_line_stream(spark, landing, max_files).writeStream.foreachBatch(merge), checkpoint, trigger)


def _late() -> Column:
    return F.coalesce(F.col("date") < F.col("cut"), F.lit(False))


def late_lines(spark: SparkSession, table: str, by: str = "batch_id") -> DataFrame:
    """Number of lines dropped as late, for every ``batch_id`` or ``arrival_day``."""
    batches = spark.read.parquet(f"{table}-batches").withColumn("batch_id", F.col("v") - 1)
    cuts = spark.read.parquet(f"{table}-days").select("v", "arrival_day", "cut")
    late = F.when(_late(), F.col("advances") + F.col("declines")).otherwise(0)
    return batches.join(cuts, ["v", "arrival_day"]).groupBy(by).agg(F.sum(late).alias("late_lines"))
