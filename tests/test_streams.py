"""Streaming jobs over landed files: several batches in one run, and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from quoteworks.sources import versioned
from quoteworks.streaming import feed_streams, rating_streams


def test_holdout_labels_of_one_very_active_user(spark, scratch):
    rows = spark.range(1, 60_001).select(
        F.col("id").alias("pos"), F.when(F.col("id") % 20 == 0, F.col("id") % 7).otherwise(99).alias("user_id"),
        F.lit(1).cast("long").alias("item_id"), F.lit(3).alias("rating"), F.lit(0).cast("long").alias("ts"))
    landing, target, checkpoint = (os.path.join(scratch, x) for x in ("landing", "target", "checkpoint"))
    for part in (rows.where("pos <= 55000"), rows.where("pos > 55000")):
        part.repartition(3).write.mode("append").parquet(landing)
        rating_streams.start_holdout_labels(spark, landing, target, checkpoint).awaitTermination()
    got = {r.pos: (r.user_id, r.ordinal, r.split) for r in rating_streams.holdout_labels(spark, target).collect()}
    seen, want = {}, {}
    for pos in range(1, 60_001):
        user = pos % 7 if pos % 20 == 0 else 99
        seen[user] = seen.get(user, 0) + 1
        want[pos] = (user, seen[user], "test" if seen[user] <= 10 else "base")
    assert got == want


def test_late_lines_are_dropped_and_counted(spark, scratch):
    # invented feed lines: (arrival day, trade date, how many lines)
    days = [("2020-01-30", "2020-01-30", 2), ("2020-01-31", "2020-01-01", 3), ("2020-01-31", "2020-01-20", 1), ("2020-02-01", "2020-01-19", 4)]
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "counts")
    for day in sorted({d[0] for d in days}):
        lines = [(f"feed/{day}/a.tsv", i, f"X\tAB\t{date}\t1.0\t2.0\t1.0\t1.5\t10\t1.5")
                 for arrived, date, n in days if arrived == day for i in range(n)]
        frame = spark.createDataFrame(lines, "file_name string, line_no long, line string")
        frame.coalesce(1).write.mode("append").parquet(landing)
    query = feed_streams.start_advance_decline(spark, landing, table, os.path.join(scratch, "checkpoint"), max_files=1)
    query.awaitTermination()
    got = {r.date: (r.advances, r.declines) for r in versioned.read_latest(spark, table).collect()}
    assert got == {"2020-01-30": (2, 0), "2020-01-20": (1, 0)}
    assert [tuple(r) for r in feed_streams.late_lines(spark, table).orderBy("batch_id").collect()] == [(0, 0), (1, 3), (2, 4)]


@pytest.mark.parametrize("runs", [[["01-30", "01-31", "02-01"]], [["01-30", "01-31"], ["01-31", "02-01"]]])
def test_late_lines_depend_on_arrival_days_not_batches(spark, scratch, runs):
    # invented feed lines: arrival day and trade dates; the days come in one batch, or one of them in two parts
    days = {"01-30": ["01-30", "01-30"], "01-31": ["01-01", "01-20", "02-20"], "02-01": ["02-09", "02-10"]}
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "counts")
    for n, run in enumerate(runs):
        lines = [(f"feed/2020-{day}/{n}.tsv", i, f"X\tAB\t2020-{date}\t1.0\t2.0\t1.0\t1.5\t10\t1.5") for day in run for i, date in enumerate(days[day])]
        spark.createDataFrame(lines, "file_name string, line_no long, line string").write.mode("append").parquet(landing)
        feed_streams.start_advance_decline(spark, landing, table, os.path.join(scratch, "checkpoint")).awaitTermination()
    times = sum("01-31" in run for run in runs)
    got = {r.date[5:]: (r.advances, r.declines) for r in versioned.read_latest(spark, table).collect()}
    assert got == {"01-30": (2, 0), "01-20": (times, 0), "02-20": (times, 0), "02-10": (1, 0)}
    late = feed_streams.late_lines(spark, table, by="arrival_day").orderBy("arrival_day").collect()
    assert [tuple(r) for r in late] == [("2020-01-30", 0), ("2020-01-31", times), ("2020-02-01", 1)]
