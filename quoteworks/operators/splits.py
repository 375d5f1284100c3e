"""Reproducible train/test splits of a ratings log, driven by log position.

Splits depend on line order (``pos``), never on timestamps.  Per-user
ordinals and global ranks come from :mod:`.positions`, so neither a very
active user nor the whole log is ever funnelled into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .positions import DEFAULT_BLOCK, number_rows, ordinal_within, rank_by_position

RATING_ORDER = ["user_id", "item_id", "pos"]


def user_ordinal(df: DataFrame, key: str = "user_id", pos: str = "pos",
                 block: int = DEFAULT_BLOCK) -> DataFrame:
    """Adds ``ordinal``: 1, 2, 3, ... over each user's rows in ``pos`` order."""
    return ordinal_within(df, key, pos, "ordinal", block)


def holdout_labels(
    with_ordinal: DataFrame,
    start: int,
    stop: int,
    max_test: int = 0,
    pos: str = "pos",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Adds ``split``: rows whose ordinal lies in ``[start, stop]`` are
    candidates; with ``max_test > 0`` only the first ``max_test`` candidates
    by ``pos`` across all users are ``test``.  Everything else is ``base``.

    The cap is a cut position found once: candidates are ranked by ``pos``
    (a bounded-block rank) and the cut is the largest ``pos`` with rank at
    most ``max_test``, used as a scalar subquery.
    """
    cand = F.col("ordinal").between(start, stop)
    if max_test and max_test > 0:
        ranked = rank_by_position(
            with_ordinal.where(cand).select(pos), pos, "_crank", block
        )
        cut = ranked.where(F.col("_crank") <= max_test).agg(F.max(pos)).scalar()
        test = cand & F.coalesce(F.col(pos) <= cut, F.lit(False))
    else:
        test = cand
    return with_ordinal.withColumn("split", F.when(test, "test").otherwise("base"))


def holdout_split(df: DataFrame, start: int, stop: int, max_test: int = 0,
                  key: str = "user_id", pos: str = "pos",
                  block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per-user holdout: ordinals then the (optionally capped) test label."""
    return holdout_labels(user_ordinal(df, key, pos, block), start, stop, max_test, pos, block)


def assign_folds(df: DataFrame, k: int = 5, pos: str = "pos",
                 block: int = DEFAULT_BLOCK) -> DataFrame:
    """Adds ``block``: the row's contiguous test block, floor((r-1)*k/n)+1,
    where r is the rank of ``pos`` and n the row count.  Block sizes differ
    by at most one at any n; it is not random and not stratified."""
    n = df.agg(F.count(F.lit(1))).scalar()
    ranked = rank_by_position(df, pos, "_r", block)
    return ranked.withColumn(
        "block", (F.floor((F.col("_r") - 1) * k / n) + 1).cast("int")
    ).drop("_r")


def kfold_splits(df: DataFrame, k: int = 5, pos: str = "pos",
                 block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every row once per fold: ``test`` in the fold equal to its block,
    ``base`` in the others (k x n rows, one generator instead of k unions)."""
    folds = assign_folds(df, k, pos, block)
    return (
        folds.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(k))))
        .withColumn("split", F.when(F.col("fold") == F.col("block"), "test").otherwise("base"))
        .drop("block")
    )


def fold_sizes(df: DataFrame, k: int = 5) -> DataFrame:
    """Rows, users and movies in the ``test`` and ``base`` set of every fold that
    has any.

    A fold's base set is all but its block, so it lacks only the users and
    movies that occur in that block alone.  Each is therefore reduced to
    the set of blocks it occurs in, and no row is copied for its folds.
    """
    rows = cut_lineage(assign_folds(df.select("pos", "user_id", "item_id"), k).select("block", "user_id", "item_id"))

    def spread(name: str, key: str) -> DataFrame:
        blocks = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set("block").alias("blocks"))
        single, first = F.size("blocks") == 1, F.array_min("blocks")
        per = blocks.select(F.explode("blocks").alias("fold"), single.alias("single"), first.alias("first")).groupBy("fold").agg(
            F.count("*").alias(f"{name}_test"), F.count_if("single").alias("single"), F.count_if(F.col("first") == F.col("fold")).alias("first"))
        per = every.join(per, "fold", "left").fillna(0)
        # every key has one first block, so these add up to the number of keys
        return per.select("fold", f"{name}_test", (F.sum("first").over(Window.partitionBy()) - F.col("single")).alias(f"{name}_base"))

    every = df.sparkSession.range(1, k + 1).select(F.col("id").cast("int").alias("fold"))
    sizes = every.join(rows.groupBy(F.col("block").alias("fold")).agg(F.count("*").alias("rows_test")), "fold", "left").fillna(0)
    sizes = sizes.withColumn("rows_base", F.sum("rows_test").over(Window.partitionBy()) - F.col("rows_test"))
    found = sizes.join(spread("users", "user_id"), "fold").join(spread("items", "item_id"), "fold")
    sets = [F.struct(F.lit(split).alias("split"), *[F.col(f"{c}_{split}").alias(c) for c in ("rows", "users", "items")]) for split in ("test", "base")]
    return found.select("fold", F.inline(F.array(*sets))).where("rows > 0")


def number_split_files(df: DataFrame, parts: list[str]) -> DataFrame:
    """Adds ``seq``: each row's line number in its split file, the files
    being sorted by user, item, then log position."""
    return number_rows(df, RATING_ORDER, parts, "seq")


def sort_ratings(df: DataFrame) -> DataFrame:
    """Split-file order: user, item, then log position, all numeric."""
    return df.orderBy(*RATING_ORDER)


def capped_holdout_split(df: DataFrame, start: int, stop: int, max_test: int,
                         key: str = "user_id", pos: str = "pos",
                         block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per-user holdout where only the first ``max_test`` candidates across
    all users, by ``pos``, are test rows (``max_test <= 0``: no cap)."""
    return holdout_split(df, start, stop, max_test, key, pos, block)
