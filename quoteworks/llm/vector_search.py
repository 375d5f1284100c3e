"""Approximate nearest neighbours by cosine with balanced posting lists.

A bounded sample of the vectors is split into clusters of similar size.  Every
vector joins the list of its nearest centroid, and vectors near a boundary also
those of other centroids about as close.  A query reads the lists whose
centroids are not much farther than the nearest.  Nearest centroids are found by
walking a neighbour graph over the centroids, which each task holds in memory.

Equal vectors are indexed once with their smallest ids, and long lists are cut
into pieces, so neither a common vector nor a full list burdens one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import group_starts, stored, whole_groups


ROUNDING = 1e-5  # of cosines in single precision


@dataclass(frozen=True)
class Settings:
    sample_rows: int = 20_000  # vectors that the centroids are fitted to, the first by hash
    list_rows: int = 200  # wanted vectors in a list
    most_lists: int = 2_048  # bounds the centroids and their graph to a few MB
    copies: int = 4  # lists that a vector may join
    copy_ratio: float = 1.1  # ... with centroids at most this much farther than the nearest
    probes: int = 96  # lists that a query may read
    probe_ratio: float = 1.6
    piece_rows: int = 2_000


def balanced_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Unit centroids of about ``count`` clusters, the largest split first.
    A cluster of equal vectors is not split."""
    rng = np.random.default_rng(11)
    most = max(1, -(-len(sample) // count))
    waiting, done = [np.arange(len(sample))], []
    while waiting:
        rows = waiting.pop()
        if len(rows) <= most:
            done.append(rows)
            continue
        k = min(8, -(-len(rows) // most))
        centre = sample[rng.choice(rows, k, replace=False)]
        for _ in range(8):
            nearest = (sample[rows] @ centre.T).argmax(1)
            centre = np.stack([sample[rows[nearest == i]].sum(0) if (nearest == i).any() else centre[i] for i in range(k)])
            centre /= np.maximum(np.linalg.norm(centre, axis=1, keepdims=True), 1e-12)
        parts = [p for i in range(k) if len(p := rows[(sample[rows] @ centre.T).argmax(1) == i])]
        if len(parts) == 1:
            done += parts
        else:
            waiting += parts
    centres = np.stack([sample[rows].mean(0) for rows in done])
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, each linked to its nearest ones and to a few at random."""

    centres: np.ndarray
    links: np.ndarray

    @staticmethod
    def build(centres: np.ndarray, near: int = 16, far: int = 4) -> CentroidGraph:
        n = len(centres)
        near = min(near, n)
        closest = np.argsort(-(centres @ centres.T), axis=1, kind="stable")[:, :near]
        return CentroidGraph(centres, np.hstack([closest, np.random.default_rng(5).integers(0, n, (n, far))]))

    def nearest(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to ``width`` close centroids of each unit vector and their
        distances, closest first: a best-first walk for all vectors at once
        that ends when every centroid it would keep has been visited."""
        n, width = len(self.centres), min(width, len(self.centres))
        rows = np.arange(len(vectors))[:, None]
        seen = np.zeros((len(vectors), n), bool)
        visited = np.zeros((len(vectors), n + 1), bool)
        entry = np.random.default_rng(3).choice(n, min(n, max(width, 8)), replace=False)
        best = np.tile(entry, (len(vectors), 1))
        seen[rows, best] = True
        score = vectors @ self.centres[entry].T
        while True:
            order = np.argsort(-score, axis=1, kind="stable")[:, :width]
            best, score = best[rows, order], score[rows, order]
            open_ = ~visited[rows, best] & np.isfinite(score)
            if not open_.any():
                return best, np.sqrt(np.maximum(0, 2 - 2 * score))
            step = np.argsort(~open_, axis=1, kind="stable")[:, :4]  # the best four that are open
            at = np.where(open_[rows, step], best[rows, step], n)
            visited[rows, at] = True
            found = np.vstack([self.links, np.full(self.links.shape[1], -1)])[at].reshape(len(vectors), -1)
            found.sort(axis=1)
            new = (found >= 0) & ~seen[rows, found]
            new[:, 1:] &= found[:, 1:] != found[:, :-1]
            r, c = np.nonzero(new)
            seen[r, found[r, c]] = True
            worth = np.full(found.shape, -np.inf)
            worth[r, c] = np.einsum("ij,ij->i", vectors[r], self.centres[found[r, c]])
            best, score = np.hstack([best, found]), np.hstack([score, worth])


def _unit(frame: pd.DataFrame) -> np.ndarray:
    """Vectors at length one; the largest component is scaled to 1 first, so
    that no square over- or underflows."""
    vectors = np.stack(frame.vector.to_list()).astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _listed(graph: CentroidGraph, lists: int, ratio: float, column: str) -> Callable:
    """Task that repeats each row for every list it belongs to."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in frames:
            for start in range(0, len(whole), 1000):
                frame = whole.iloc[start : start + 1000]
                found, distance = graph.nearest(_unit(frame), lists)
                row, place = np.nonzero(distance <= ratio * distance[:, :1] + 1e-9)
                yield frame.iloc[row].assign(**{column: found[row, place]})

    return run


def _best_in_lists(k: int) -> Callable:
    """Task that compares the queries of each list piece with its vectors."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["list", "piece"]):
            starts = group_starts(frame.list.to_numpy(), frame.piece.to_numpy())
            units, vid = _unit(frame), frame.vid.to_numpy()
            rough, by_id = units.astype(np.float32), pd.factorize(frame.first_id, sort=True)[0]
            asks, out = frame.asks.to_numpy(bool), []
            for a, b in zip(starts, [*starts[1:], len(frame)], strict=True):
                ask, held = a + np.flatnonzero(asks[a:b]), a + np.flatnonzero(~asks[a:b])
                for part in np.array_split(ask, -(-len(ask) // 1000)) if len(ask) and len(held) else []:
                    score = rough[part] @ rough[held].T
                    width = min(len(held), k + 1)
                    last = np.partition(score, -width, axis=1)[:, -width]
                    # whatever may tie with the last place is scored exactly before ids decide
                    row, place = np.nonzero(score >= last[:, None] - ROUNDING)
                    exact = (units[part[row]] * units[held[place]]).sum(1)
                    order = np.lexsort((by_id[held[place]], -exact, row))
                    row, place = row[order], place[order]
                    best = np.arange(len(row)) - np.searchsorted(row, row) < width
                    out.append(pd.DataFrame({"query": vid[part[row[best]]], "vid": vid[held[place[best]]]}))
            if out:
                yield pd.concat(out)

    return run


def _scores(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cosine of the original vectors in double precision."""
    for frame in frames:
        a = _unit(frame[["query_vector"]].rename(columns={"query_vector": "vector"}))
        score = (a * _unit(frame)).sum(1)
        yield frame[["query", "vid"]].assign(score=score)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, settings: Settings = Settings(),
                    vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest
    vectors found for each query, itself left out; ties go to the smaller id.

    ``queries`` are rows of ``vectors``.  Vectors that are null, empty, zero or
    hold a null or non-finite component take no part, nor do rows with a null
    id; all others must have the same length.  Repeated rows count once.  A
    query whose lists hold fewer than ``k`` others is compared with all vectors.
    """
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        v = F.transform(F.col(embedding), lambda x: x.cast("double"))
        good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
        return df.select(F.col(vec_id).alias("id"), F.col(embedding).alias("vector")).where(F.coalesce(good, F.lit(False)) & F.col("id").isNotNull()).distinct()

    # k + 1 ids of each distinct vector are enough for any answer
    ranked = usable(vectors).withColumn("n", F.row_number().over(Window.partitionBy("vector").orderBy("id"))).where(F.col("n") <= k + 1)
    held = ranked.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    held = stored(held.select(F.monotonically_increasing_id().alias("vid"), "vector", "ids"), "distinct-vectors")
    asked = stored(usable(queries).join(held.drop("ids"), "vector").select("id", "vid"), "queries")
    count = held.count()
    kind = held.schema["vector"].dataType.simpleString()
    result = f"query_id {vectors.schema[vec_id].dataType.simpleString()}, rank int, vec_id {vectors.schema[vec_id].dataType.simpleString()}, score double"
    if not count:
        return spark.createDataFrame([], result)

    sample = held.orderBy(F.xxhash64("vid")).limit(settings.sample_rows).select("vector").toPandas()
    lists = max(1, min(settings.most_lists, count // settings.list_rows))
    graph = CentroidGraph.build(balanced_centroids(_unit(sample), lists))

    listed = f"vid long, first_id {vectors.schema[vec_id].dataType.simpleString()}, vector {kind}, list int"
    named = held.select("vid", F.col("ids")[0].alias("first_id"), "vector")
    postings = named.mapInPandas(_listed(graph, settings.copies, settings.copy_ratio, "list"), listed)
    postings = stored(postings, "postings")
    # one row for each centroid, so the pieces of all lists fit in a small table
    pieces = postings.groupBy("list").agg(F.ceil(F.count("*") / settings.piece_rows).cast("int").alias("pieces"))
    pieces = F.broadcast(stored(pieces, "pieces"))
    readers = named.join(asked.select("vid").distinct(), "vid").mapInPandas(
        _listed(graph, settings.probes, settings.probe_ratio, "list"), listed)
    both = (
        postings.join(pieces, "list").select("list", F.pmod(F.xxhash64("vid"), "pieces").cast("int").alias("piece"), "vid", "first_id", "vector", F.lit(False).alias("asks"))
        .union(readers.join(pieces, "list").select("list", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)), "vid", "first_id", "vector", F.lit(True)))
    )
    near = both.repartition("list", "piece").sortWithinPartitions("list", "piece").mapInPandas(_best_in_lists(k), "query long, vid long")

    def answers(pairs: DataFrame) -> DataFrame:
        asking = held.select(F.col("vid").alias("query"), F.col("vector").alias("query_vector"))
        scored = pairs.distinct().join(asking, "query").join(held.select("vid", "vector"), "vid").mapInPandas(_scores, "query long, vid long, score double")
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0])
        top = scored.join(held.select("vid", "ids"), "vid").withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
        found = asked.select(F.col("id").alias("query_id"), F.col("vid").alias("query")).join(top, "query")
        found = found.select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)

    found = stored(answers(near), "neighbours")
    short = asked.join(found.where(F.col("rank") == k), asked.id == found.query_id, "left_anti")
    if short.isEmpty():
        return found
    # compare the few queries that found too little with everything, block by block
    blocks = -(-count // settings.piece_rows)
    whole = (
        named.select(F.lit(0).alias("list"), F.pmod(F.xxhash64("vid"), F.lit(blocks)).cast("int").alias("piece"), "vid", "first_id", "vector", F.lit(False).alias("asks"))
        .union(named.join(short.select("vid").distinct(), "vid").select(F.lit(0), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "vid", "first_id", "vector", F.lit(True)))
    )
    rest = answers(whole.repartition("list", "piece").sortWithinPartitions("list", "piece").mapInPandas(_best_in_lists(k), "query long, vid long"))
    again = short.select(F.col("id").alias("query_id"))
    return found.join(again, "query_id", "left_anti").union(rest.join(again, "query_id", "left_semi"))
