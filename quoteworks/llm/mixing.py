"""Mix the sources of a corpus to target weights by Poisson replication.

A source that should make up a larger share than it has is repeated, one that
should shrink is thinned.  Each document appears a Poisson-distributed number
of times whose mean is its source's repetition rate.  The draw is a function of
the document and the seed alone, so a rerun or a recomputed task repeats it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import small_side, stored

PART_RATE = 32.0  # a higher rate is drawn as a sum of independent parts of at most this rate
LEVELS = 160  # at rate 32, the probability of more than 160 is under 2**-64


def source_rates(docs: DataFrame, weights: DataFrame | None = None, power: float = 0.5,
                 source: str = "source", text: str = "text") -> DataFrame:
    """Repetition rate of each source: its target share over its present share.

    ``weights`` has the columns ``source`` and ``weight`` (any positive
    scale; a source it lacks gets rate 0).  Without it, targets are the present sizes raised to
    ``power``, which lifts small sources without making all equal.  Sizes count
    characters, and one per document for the separator.  The total size stays
    the same.  Documents with a null source form a source of their own.
    """
    size = F.coalesce(F.length(text), F.lit(0)) + 1
    sizes = docs.select(F.col(source).alias("source"), size.cast("double").alias("size")).groupBy("source").agg(F.sum("size").alias("size"))
    if weights is None:
        target = sizes.withColumn("weight", F.pow("size", F.lit(power)))
    else:
        given = weights.select(F.col("source").alias("given"), F.col("weight").cast("double").alias("weight"))
        target = sizes.join(given, F.col("source").eqNullSafe(F.col("given")), "left").drop("given").fillna(0.0, ["weight"])
    target = stored(target, "source-sizes")
    total = target.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    grown = total["size"] / total["weight"] if total["weight"] else 0.0
    return target.select("source", (F.col("weight") * grown / F.col("size")).alias("rate"))


def _uniform(key: Column, part: Column, seed: int) -> Column:
    """A number in (0, 1) with 52 random bits from a hash."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), part, key), 12)
    return (bits.cast("double") + 0.5) / float(1 << 52)


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0, source: str = "source",
                key: tuple[str, ...] = ("doc_id", "text"), copy: str | None = None) -> DataFrame:
    """Repeat each document by its source's rate and shuffle all copies.

    ``rates`` has the columns ``source`` and ``rate``.  The columns of ``docs``
    are returned, and with ``copy`` also the number of the copy, from 1.  Rows equal in all
    ``key`` columns, nulls included, get the same count.  A source without a
    rate gets no copies.

    The Poisson distribution is inverted: a source's table holds P(count <= k)
    for each k, and a document's count is the number of entries below its
    uniform number.  Copies go to partitions by a hash and are ordered by it
    there, which is a random order of the whole result and leaves no hot source.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / PART_RATE)).cast("int")
    each = F.col("rate") / F.col("parts")
    start = F.struct(F.exp(-each).alias("p"), F.array(F.exp(-each)).alias("upto"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * each / k
        return F.struct(p.alias("p"), F.concat(acc["upto"], F.array(F.element_at(acc["upto"], -1) + p)).alias("upto"))

    tables = (
        rates.where("rate > 0").withColumn("parts", parts)
        .withColumn("upto", F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), start, step)["upto"])
        .select(F.col("source").alias("rated"), "parts", "upto")
    )
    tables = small_side(stored(tables, "count-tables"), rows=5_000)
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).alias("of"), F.xxhash64(*key).alias("drawn"))
    count = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")), F.lit(0),
        lambda n, part: n + F.size(F.filter("upto", lambda p: p < _uniform(F.col("drawn"), part, seed))),
    )
    copies = (
        rows.join(tables, F.col("of").eqNullSafe(F.col("rated")))
        .select("doc", "drawn", count.alias("n"))
        .where("n > 0")
        .select("doc", "drawn", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("copy_no"))
        .withColumn("place", F.xxhash64(F.lit(seed), F.lit("place"), "drawn", "copy_no"))
    )
    shuffled = copies.repartition("place").sortWithinPartitions("place")
    kept = [F.col("doc").getField(c).alias(c) for c in docs.columns if c != copy]
    return shuffled.select(*kept, *([F.col("copy_no").alias(copy)] if copy else []))
