"""Row positions without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task.  These operators number rows in two steps instead: number rows inside
bounded pieces, then add an offset taken from a small table of per-piece
counts.  The only single-task work is a running sum over that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

# Integer positions are grouped into blocks of this many consecutive values;
# a block never holds more rows than this, whatever the key skew.
DEFAULT_BLOCK = 1 << 20


def _block(pos: Column, block: int) -> Column:
    return F.floor(pos / F.lit(block)).cast("bigint")


def rank_by_position(
    df: DataFrame, pos: str = "pos", name: str = "rank", block: int = DEFAULT_BLOCK
) -> DataFrame:
    """Adds the 1-based rank of the unique integer column ``pos``.

    Rows are numbered within value blocks of ``pos`` (at most ``block`` rows
    each); a running sum of block sizes, one row per block, gives offsets.
    """
    keyed = df.withColumn("_blk", _block(F.col(pos), block))
    sizes = keyed.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_blk",
        (
            F.sum("_n").over(Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_off"),
    ).fillna(0, subset=["_off"])
    inner = F.row_number().over(Window.partitionBy("_blk").orderBy(pos))
    return (
        keyed.withColumn("_in", inner)
        .join(offsets, "_blk")
        .withColumn(name, (F.col("_off") + F.col("_in")).cast("bigint"))
        .drop("_blk", "_in", "_off")
    )


def ordinal_within(
    df: DataFrame,
    key: str = "user_id",
    pos: str = "pos",
    name: str = "ordinal",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Adds, per row, the count of rows with the same ``key`` and a ``pos`` at
    or before its own (1, 2, 3, ... in ``pos`` order).

    A key holding a third of all rows is still spread over many tasks: rows
    are numbered within (key, position block) pieces of at most ``block``
    rows, and each piece's offset is a running sum over that key's pieces.
    """
    keyed = df.withColumn("_blk", _block(F.col(pos), block))
    sizes = keyed.groupBy(key, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(key, "_blk", F.sum("_n").over(earlier).alias("_off")).fillna(
        0, subset=["_off"]
    )
    inner = F.row_number().over(Window.partitionBy(key, "_blk").orderBy(pos))
    return (
        keyed.withColumn("_in", inner)
        .join(offsets, [key, "_blk"])
        .withColumn(name, (F.col("_off") + F.col("_in")).cast("bigint"))
        .drop("_blk", "_in", "_off")
    )


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    groups: Sequence[str] = (),
    name: str = "seq",
) -> DataFrame:
    """Adds the 1-based position of each row within its ``groups`` when ordered
    by ``order`` (which should make the order total).

    The frame is range-partitioned and sorted by ``groups + order``, so a
    large group spreads over many tasks; each row takes a monotonically
    increasing id in sort order.  Per-task counts per group give offsets.
    The numbered frame is checkpointed first so both uses see the same ids.
    The result keeps the sort's layout: task i holds the i-th key range, in
    order, so a sort within tasks restores the global order.
    """
    keys = [F.col(g) for g in groups] + [F.col(o) if isinstance(o, str) else o for o in order]
    ranged = (
        df.orderBy(*keys)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    ranged = cut_lineage(ranged)
    gcols = list(groups)
    counts = ranged.groupBy("_task", *gcols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = Window.partitionBy(*gcols).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1
    ) if gcols else Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_task", *gcols, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off")
    )
    # Range partitions hold contiguous key ranges, so the offsets table has
    # about one row per task plus one per group boundary: a bound set by the
    # partition count, small enough to broadcast.  Broadcasting also keeps the
    # sorted frame's partitioning and order for later sorts on the same keys.
    offsets = F.broadcast(offsets)
    # null-safe join on the group columns: a null group value is a real group.
    cond = [ranged["_task"] == offsets["_task"]] + [
        ranged[g].eqNullSafe(offsets[g]) for g in gcols
    ]
    return (
        ranged.join(offsets, cond)
        .select(
            ranged["*"],
            (offsets["_off"] + ranged["_mid"] - offsets["_first"] + 1).cast("bigint").alias(name),
        )
        .drop("_task", "_mid")
    )


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int,
    name: str = "rank",
    spread_by: str | None = None,
    spread: int = 64,
) -> DataFrame:
    """The ``k`` first rows of each group by ``order``, ranked 1..k.

    With ``spread_by``, each group is first cut into ``spread`` pieces by a
    hash of that column and the top ``k`` of every piece is kept; the final
    ranking then sees at most ``k * spread`` rows per group.  The result is
    exact, because a group's top ``k`` rows are each in their piece's top
    ``k``, and no group, however large, is sorted whole in one task.
    """
    gcols = list(groups)
    if spread_by is not None:
        piece = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(spread))
        df = (
            df.withColumn("_piece", piece)
            .withColumn("_r", F.row_number().over(Window.partitionBy(*gcols, "_piece").orderBy(*order)))
            .where(F.col("_r") <= k)
            .drop("_piece", "_r")
        )
    w = Window.partitionBy(*gcols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)
