"""Connected components of a link table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each node's component, for links a-b among nodes 0 to n - 1."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        if np.array_equal(root[a], root[b]):
            return root
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root[root], root):
            root = root[root]


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest id of its component, for every id in
    the columns ``a`` and ``b`` of ``links``.

    Each round, every node sends the smallest id it is linked to on to its
    neighbours, so links turn into stars around the roots in about the
    logarithm of the longest chain.  A round moves no more links than there
    are, and a node with very many links is only ever aggregated or joined.
    Rounds are written to the shared folder.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        # larger neighbours move to the smallest id next to a node, then nodes
        # point at the smallest of their smaller neighbours
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        lower = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(lower, "a")
        links = stored(
            joined.select("a", F.col("least").alias("b"))
            .union(joined.where("b <> least").select("b", "least"))
            .distinct(),
            "links",
        )
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
