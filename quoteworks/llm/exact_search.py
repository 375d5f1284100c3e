"""Exact search for the largest inner products through global score histograms.

All vectors are scored against all queries, block by block, but scores are never
stored.  Each pass counts them in a histogram per query, added up over all
blocks, which narrows down where the query's k-th highest score lies.  When that
score is known, a last pass returns what reaches it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import fixed_point, stored

BIN_BITS = 10
BINS = 1 << BIN_BITS
BLOCK_ROWS = 32_768  # vectors that a task holds at once
CELLS = 1 << 21  # scores that a task holds at once
NO_SCORE = -(1 << 62)


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors.  Floating-point matrix
    products are exact, and much faster, as long as no sum can need rounding."""
    largest = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * vectors.shape[1]
    kind = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else np.int64
    return (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)


def _histogram(score: np.ndarray, asked: pd.DataFrame, ids: np.ndarray, k: int) -> pd.DataFrame:
    """Scores in each bin of a query's range.  Bins with ``k`` or more scores of
    this block above them can't hold the k-th highest and are left out."""
    place = score - asked.low.to_numpy()[:, None] >> asked["shift"].to_numpy()[:, None]
    row, column = np.nonzero((place >= 0) & (score < asked.high.to_numpy()[:, None]))
    count = np.bincount(row * BINS + place[row, column], minlength=len(asked) * BINS).reshape(-1, BINS)
    above = count[:, ::-1].cumsum(1)[:, ::-1] - count
    row, place = np.nonzero((count > 0) & (above < k))
    return pd.DataFrame({"query": asked.id.to_numpy()[row], "bin": place, "n": count[row, place]})


def _reaching(score: np.ndarray, asked: pd.DataFrame, ids: np.ndarray, k: int) -> pd.DataFrame:
    """Scores that reach the query's k-th highest; of more than ``k``, the highest with the smallest ids."""
    row, column = np.nonzero((score >= asked.low.to_numpy()[:, None]) & (score > NO_SCORE))
    found = pd.DataFrame({"query": asked.id.to_numpy()[row], "vid": ids[column], "score": score[row, column]})
    order = np.lexsort((found.vid, -found.score, row))
    row = row[order]
    return found.iloc[order[np.arange(len(row)) - np.searchsorted(row, row) < k]]


def _scored(use: Callable, k: int) -> Callable:
    """Task that holds the vectors of a block, which come first, and passes
    their scores for the queries that follow to ``use``."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held, matrix = None, [], None
        for frame in frames:
            for (number, asks), part in frame.groupby(["block", "asks"], sort=True):
                if number != block:
                    block, held, matrix = number, [], None
                if not asks:
                    held.append((part.id.to_numpy(), np.stack(part.vector.to_list())))
                    continue
                if not held:
                    continue
                if matrix is None:
                    ids, matrix = (np.concatenate(x) for x in zip(*held, strict=True))
                    order = np.argsort(ids)
                    ids, matrix = ids[order], matrix[order]
                step = max(1, CELLS // len(ids))
                for start in range(0, len(part), step):
                    asked = part.iloc[start : start + step]
                    score = inner_products(np.stack(asked.vector.to_list()), matrix)
                    own = np.minimum(np.searchsorted(ids, asked.id), len(ids) - 1)
                    same = np.flatnonzero(ids[own] == asked.id)
                    score[same, own[same]] = NO_SCORE
                    yield use(score, asked, ids, k)

    return run


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` vectors with
    the largest inner product with each query, itself left out.

    Components are taken as ``floor(256 * x)``, so scores are whole numbers.
    Ties go to the smaller id.  A query with fewer than ``k`` others gets them
    all.  ``queries`` are rows of ``vectors``.  Vectors that are null, empty or
    hold a null or non-finite component take no part, nor do rows with a null
    id; all others must have the same length.  Of several vectors with one id,
    the smallest counts.  Other columns are ignored.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        whole = df.select(F.col(vec_id).cast("long").alias("id"), fixed_point(F.col(embedding)).alias("vector"))
        return whole.where("id is not null and size(vector) > 0").groupBy("id").agg(F.min("vector").alias("vector"))

    held = stored(usable(vectors), "whole-vectors")
    size = held.agg(F.count("*"), F.max(F.array_max(F.transform("vector", lambda x: F.abs(x).cast("long"))))).first()
    blocks = max(3 * spark.sparkContext.defaultParallelism, -(-size[0] // BLOCK_ROWS))
    # no score is farther from 0 than the sum of a query's components times the largest of all
    reach = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + F.abs(x)) * F.lit(size[1] or 0)
    bits = F.length(F.bin(2 * reach + 1))
    asked = held.join(queries.select(F.col(vec_id).cast("long").alias("id")).distinct(), "id")
    asked = stored(asked.select(
        "id", "vector", (-reach).alias("low"), (reach + 1).alias("high"), F.greatest(bits - BIN_BITS, F.lit(0)).alias("shift"),
        F.lit(0).cast("long").alias("above"), F.lit(False).alias("known")), "queries")

    held = held.select(
        F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(False).alias("asks"), "id", "vector",
        F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high"), F.lit(0).alias("shift"))

    def over_all(use: Callable, asked: DataFrame, result: str) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
        both = held.union(asked.select(everywhere, F.lit(True), "id", "vector", "low", "high", "shift"))
        return both.repartition("block").sortWithinPartitions("block", "asks").mapInPandas(_scored(use, k), result)

    while not (open_ := asked.where("not known")).isEmpty():
        counts = over_all(_histogram, open_, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        higher = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin"))) - F.col("n")
        counts = counts.withColumn("higher", higher).join(asked.select(F.col("id").alias("query"), F.col("above").alias("before")), "query")
        holding = counts.where((F.col("before") + F.col("higher") < k) & (F.col("before") + F.col("higher") + F.col("n") >= k))
        # a query without such a bin has fewer than k others, and keeps its lowest score
        asked = stored(asked.join(holding, asked.id == holding.query, "left").select(
            "id", "vector", F.expr("low + shiftleft(coalesce(bin, 0), shift)").alias("low"),
            F.expr("low + shiftleft(coalesce(bin, 0) + 1, shift)").alias("high"),
            F.greatest(F.col("shift") - BIN_BITS, F.lit(0)).alias("shift"),
            (F.col("above") + F.coalesce("higher", F.lit(0))).alias("above"),
            F.expr("known or shift = 0 or bin is null").alias("known")), "score-ranges")

    kind = vectors.schema[vec_id].dataType
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vid")
    found = over_all(_reaching, asked, "query long, vid long, score long").withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select(
        F.col("query").cast(kind).alias("query_id"), "rank", F.col("vid").cast(kind).alias("vec_id"), "score")
