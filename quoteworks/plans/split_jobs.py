"""Dataset-split jobs over the ratings log: ordinals, holdouts and k folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..operators import splits
from ..session import run_folder, stored
from ..sources.ratings_text import read_ratings, write_ratings_text
from ..sources.splits_io import write_splits

RATING_VALUES = ["pos", "user_id", "item_id", "rating", "ts"]

# The two disjoint holdouts: name, first and last ordinal, test-row cap.
HOLDOUTS = [("ua", 1, 10, 100000), ("ub", 11, 20, 100000)]


def rating_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ratings numbered 1, 2, 3 in log order."""
    r = tables.ratings(spark, data_dir).select("pos", "user_id")
    return splits.user_ordinal(r).select("pos", "user_id", "ordinal")


def capped_holdout_split(spark: SparkSession, data_dir: str, start: int = 1,
                         stop: int = 10, max_test: int = 1000) -> DataFrame:
    """First ten ratings per user are candidates; only the first 1,000
    candidates across all users, by log position, become test rows."""
    r = tables.ratings(spark, data_dir).select("pos", "user_id")
    return splits.holdout_split(r, start, stop, max_test).select(
        "pos", "user_id", "ordinal", "split"
    )


def holdout_frames(ratings: DataFrame, holdouts=HOLDOUTS) -> DataFrame:
    """Every rating once per holdout, labelled test or base; ordinals are
    computed once and shared by the holdouts."""
    # the ordinals feed both holdouts and their cut subqueries: write them once
    with_ord = stored(splits.user_ordinal(ratings))
    labelled = [
        splits.holdout_labels(with_ord, start, stop, cap).withColumn("holdout", F.lit(name))
        for name, start, stop, cap in holdouts
    ]
    out = labelled[0]
    for extra in labelled[1:]:
        out = out.unionByName(extra)
    return out


def holdout_split_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ua and ub holdouts written as base and test datasets sorted by user,
    item and log position; returns every row with its line number (seq)."""
    frames = holdout_frames(tables.ratings(spark, data_dir).select(*RATING_VALUES))
    numbered = splits.number_split_files(frames, ["holdout", "split"])
    write_splits(numbered, run_folder(spark, "holdouts"), ("holdout", "split"), presorted=True)
    return numbered.select("holdout", "split", "ordinal", "seq", *RATING_VALUES)


def kfold_frames(ratings: DataFrame, k: int = 5) -> DataFrame:
    return splits.kfold_splits(ratings.select(*RATING_VALUES), k)


def kfold_split_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five folds of contiguous test blocks, written as ten datasets sorted by
    user, item and log position; returns every row with its line number."""
    numbered = splits.number_split_files(kfold_frames(tables.ratings(spark, data_dir)),
                                         ["fold", "split"])
    write_splits(numbered, run_folder(spark, "kfold"), ("fold", "split"), presorted=True)
    return numbered.select(F.col("fold").cast("int"), "split", "seq", *RATING_VALUES)


def kfold_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, users and items in each fold's base and test sets."""
    return splits.fold_sizes(tables.ratings(spark, data_dir))


def holdout_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes of the ua and ub test sets, their intersection and differences.
    The sets are compared by ``pos`` with one full outer join."""
    frames = holdout_frames(tables.ratings(spark, data_dir).select("pos", "user_id")).where(F.col("split") == "test")
    ua = frames.where(F.col("holdout") == "ua").select("pos", F.lit(True).alias("a"))
    ub = frames.where(F.col("holdout") == "ub").select("pos", F.lit(True).alias("b"))
    both = ua.join(ub, "pos", "full")
    a, b = F.col("a").isNotNull(), F.col("b").isNotNull()
    return both.agg(
        F.count_if(a).alias("ua_test"),
        F.count_if(b).alias("ub_test"),
        F.count_if(a & b).alias("both"),
        F.count_if(a & ~b).alias("ua_only"),
        F.count_if(b & ~a).alias("ub_only"),
    )


LINES_PER_FILE = 2_000_000


def ratings_text_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the log as several tab-separated files in log order and reads
    them back, recovering each line's global position across files."""
    folder = run_folder(spark, "ratings-text")
    ratings = tables.ratings(spark, data_dir)
    write_ratings_text(ratings, folder, files=max(3, ratings.count() // LINES_PER_FILE))
    return read_ratings(spark, [folder]).withColumnRenamed("pos", "line_pos")


# Expected-result SQL (DuckDB dialect) for the jobs above.

RATING_ORDINALS_SQL = """
SELECT pos, user_id, row_number() OVER (PARTITION BY user_id ORDER BY pos) AS ordinal
FROM ratings
"""

CAPPED_HOLDOUT_SQL = """
WITH o AS (SELECT pos, user_id, row_number() OVER (PARTITION BY user_id ORDER BY pos) AS ordinal
           FROM ratings),
c AS (SELECT pos, row_number() OVER (ORDER BY pos) AS k FROM o WHERE ordinal BETWEEN 1 AND 10)
SELECT o.pos, o.user_id, o.ordinal,
       CASE WHEN c.k IS NOT NULL AND c.k <= 1000 THEN 'test' ELSE 'base' END AS split
FROM o LEFT JOIN c ON o.pos = c.pos
"""

HOLDOUT_CTE = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pos) AS ordinal
           FROM ratings),
h AS (SELECT * FROM (VALUES ('ua', 1, 10, 100000), ('ub', 11, 20, 100000)) t(holdout, a, b, cap)),
c AS (SELECT h.holdout, o.pos, row_number() OVER (PARTITION BY h.holdout ORDER BY o.pos) AS k, h.cap
      FROM o JOIN h ON o.ordinal BETWEEN h.a AND h.b),
l AS (SELECT h.holdout, CASE WHEN c.k IS NOT NULL AND c.k <= c.cap THEN 'test' ELSE 'base' END
             AS split, o.*
      FROM o CROSS JOIN h LEFT JOIN c ON c.holdout = h.holdout AND c.pos = o.pos)
"""

HOLDOUT_FILES_SQL = HOLDOUT_CTE + """
SELECT holdout, split, ordinal,
       row_number() OVER (PARTITION BY holdout, split ORDER BY user_id, item_id, pos) AS seq,
       pos, user_id, item_id, rating, ts
FROM l
"""

HOLDOUT_OVERLAP_SQL = HOLDOUT_CTE + """
, a AS (SELECT pos FROM l WHERE holdout = 'ua' AND split = 'test'),
b AS (SELECT pos FROM l WHERE holdout = 'ub' AND split = 'test')
SELECT (SELECT count(*) FROM a) AS ua_test, (SELECT count(*) FROM b) AS ub_test,
       (SELECT count(*) FROM a JOIN b USING (pos)) AS both,
       (SELECT count(*) FROM a WHERE pos NOT IN (SELECT pos FROM b)) AS ua_only,
       (SELECT count(*) FROM b WHERE pos NOT IN (SELECT pos FROM a)) AS ub_only
"""

_FOLDS_CTE = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY pos) AS rk, count(*) OVER () AS n FROM ratings),
b AS (SELECT *, CAST(floor((rk - 1) * 5 / n) + 1 AS INTEGER) AS blk FROM r),
f AS (SELECT CAST(fold AS INTEGER) AS fold,
             CASE WHEN fold = blk THEN 'test' ELSE 'base' END AS split, b.*
      FROM b CROSS JOIN range(1, 6) t(fold))
"""

KFOLD_FILES_SQL = _FOLDS_CTE + """
SELECT fold, split,
       row_number() OVER (PARTITION BY fold, split ORDER BY user_id, item_id, pos) AS seq,
       pos, user_id, item_id, rating, ts
FROM f
"""

KFOLD_SIZES_SQL = _FOLDS_CTE + """
SELECT fold, split, count(*) AS rows, count(DISTINCT user_id) AS users,
       count(DISTINCT item_id) AS items
FROM f GROUP BY fold, split
"""

RATINGS_ROUNDTRIP_SQL = """
SELECT row_number() OVER (ORDER BY pos) AS line_pos, user_id, item_id, rating, ts FROM ratings
"""
