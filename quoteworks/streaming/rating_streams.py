"""Streaming jobs over the ratings log read in log order."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import utc_day
from ..operators.positions import ordinal_within
from ..sources import versioned

RATING_STREAM_SCHEMA = "pos bigint, user_id bigint, item_id bigint, rating int, ts bigint"
DEFAULT_TRIGGER = {"availableNow": True}


def rating_stream(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RATING_STREAM_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def start_daily_rating_counts(spark: SparkSession, landing: str, root: str, checkpoints: str,
                               trigger: dict | None = None,
                               max_files: int | None = None) -> list[StreamingQuery]:
    """Ratings per UTC day of ``ts`` with no watermark, so no row is ever
    late.  Two queries share the stream:

    * per-day rows, rating sum and rating count, an aggregate whose state is
      one row per day, published as a new version of ``root/days`` per batch;
    * the distinct (day, user) pairs, deduplicated in the state store and
      appended to ``root/pairs`` through the exactly-once file sink, so each
      batch writes only pairs it has not seen before.

    Distinct raters per day are then a count over the pairs.
    """
    timed = rating_stream(spark, landing, max_files).where(F.col("ts").isNotNull()).withColumn(
        "day", utc_day(F.col("ts"))
    )
    days = timed.groupBy("day").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("s"), F.count("rating").alias("c")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        versioned.write_version(batch, os.path.join(root, "days"), batch_id + 1)

    day_query = _start(
        days.writeStream.outputMode("complete").foreachBatch(publish),
        os.path.join(checkpoints, "days"), trigger,
    )
    pairs = timed.select("day", "user_id").dropDuplicates(["day", "user_id"])
    pair_query = _start(
        pairs.writeStream.format("parquet").option("path", os.path.join(root, "pairs")),
        os.path.join(checkpoints, "pairs"), trigger,
    )
    return [day_query, pair_query]


def daily_rating_counts(spark: SparkSession, root: str) -> DataFrame:
    """Ratings, distinct raters and mean rating per day from the two outputs."""
    days = versioned.read_latest(spark, os.path.join(root, "days"))
    raters = spark.read.parquet(os.path.join(root, "pairs")).groupBy("day").agg(
        F.count(F.lit(1)).alias("raters")
    )
    return days.join(raters, "day").select(
        "day", "ratings", "raters", (F.col("s") / F.col("c")).alias("mean_rating")
    )


def start_holdout_labels(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         start: int = 1, stop: int = 10, trigger: dict | None = None,
                         max_files: int | None = None) -> StreamingQuery:
    """Label each arriving rating ``test`` or ``base`` by its user's running
    count (ordinals ``start`` to ``stop`` are test), in ``target``.

    A batch is numbered like a whole log, so one very active user spreads over
    many tasks, and continues from the counts saved by earlier batches.  Labels
    and counts are written under the batch id, so a replayed batch replaces its
    own.  The log must land in ascending ``pos``.
    """
    counts = os.path.join(target, "counts")

    def label(batch: DataFrame, batch_id: int) -> None:
        own = ordinal_within(batch.select("pos", "user_id"), "user_id", "pos", "own")
        arrived = batch.groupBy("user_id").agg(F.count(F.lit(1)).alias("seen"))
        earlier = versioned.latest_version(spark, counts, before=batch_id + 1)
        seen = F.lit(0)
        if earlier is not None:
            before = versioned.read_version(spark, counts, earlier)
            own, seen = own.join(before, "user_id", "left"), F.coalesce("seen", F.lit(0))
            arrived = before.unionByName(arrived).groupBy("user_id").agg(F.sum("seen").alias("seen"))
        ordinal = (F.col("own") + seen).alias("ordinal")
        labelled = own.select("pos", "user_id", ordinal).withColumn(
            "split", F.when(F.col("ordinal").between(start, stop), "test").otherwise("base"))
        labelled.write.mode("overwrite").parquet(os.path.join(target, "labels", f"batch={batch_id}"))
        versioned.write_version(arrived, counts, batch_id + 1)

    rows = rating_stream(spark, landing, max_files)
    return _start(rows.writeStream.foreachBatch(label), checkpoint, trigger)


def holdout_labels(spark: SparkSession, target: str) -> DataFrame:
    """All labels written so far."""
    return spark.read.parquet(os.path.join(target, "labels")).drop("batch")
