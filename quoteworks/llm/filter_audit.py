"""What each filter of a chain removes, for every order the filters can run in.

Each part of the corpus keeps one sorted list of failing documents per filter,
cut into ranges of documents.  The filters that ran before remove the union of
their lists, and a filter then removes the difference between its own list and
that union.  Both are merges that gallop: the places of one list's entries in
another are searched from the last hit onwards and the runs between them are copied
whole.  Sizes are added up over the ranges, so no list is ever in one place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import group_starts, stored, text_key

SPACES = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that look at one text: under 100 words, under 80 % distinct words,
    over 10 % capitals, and marks of code or tables."""
    words = F.filter(F.split(text, SPACES), lambda word: word != "")
    n, different = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {
        "A": n < 100, "B": 100 * different < 80 * n, "C": 100 * capitals > 10 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def with_repeats(docs: DataFrame, name: str, doc_id: str = "doc_id", keys: Sequence[str] = ("key_a", "key_b")) -> DataFrame:
    """Add whether a smaller ``doc_id`` has the same ``keys``.  The first id of
    each text is looked up by id, so that a text with many copies burdens no task."""
    first = docs.groupBy(*keys).agg(F.min(doc_id).alias("first_id")).where("first_id is not null")
    first = first.select("first_id", *[F.col(k).alias(f"first_{k}") for k in keys], F.lit(True).alias("is_first"))
    same = F.col(doc_id) == F.col("first_id")
    for k in keys:
        same &= F.col(k) == F.col(f"first_{k}")
    found = docs.join(first, same, "left")
    return found.select(*docs.columns, (F.col(doc_id).isNotNull() & F.col("is_first").isNull()).alias(name))


def _places(of: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the entries of one sorted list belong in another, and which are in it."""
    place = np.searchsorted(among, of)
    return place, np.append(among, -1)[place] == of


def _postings(filters: int, outcomes: int):
    """Task that turns sorted rows into posting lists, one row for each part and range."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            starts = group_starts(frame.part.to_numpy()) if len(frame) else []
            for a, b in zip(starts, [*starts[1:], len(frame)], strict=True):
                bits = frame.bits.to_numpy()[a:b]
                lists = [np.flatnonzero(bits >> i & 1).astype(np.int32) for i in range(filters + outcomes)]
                yield pd.DataFrame({"part": [frame.part.iloc[a]], "docs": b - a, "lists": [lists]})

    return run


def _merges(filters: int, outcomes: int):
    """Task that finds what each filter removes after each set of others."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for part, docs, lists in zip(frame.part, frame.docs, frame.lists, strict=True):
                gone = {0: np.empty(0, np.int32)}
                for before in range(1 << filters):
                    for i in range(filters):
                        if before >> i & 1:
                            continue
                        place, known = _places(lists[i], gone[before])
                        removed = lists[i][~known]
                        gone.setdefault(before | 1 << i, np.insert(gone[before], place[~known], removed))
                        lost = [int(_places(removed, wanted)[1].sum()) for wanted in lists[filters:]]
                        rows.append((part, before, i, docs, len(removed), *lost))
            yield pd.DataFrame(rows, columns=["part", "before", "filter", "docs", "removed", *[f"lost_{i}" for i in range(outcomes)]])

    return run


def audit_filters(docs: DataFrame, filters: Sequence[str], outcomes: dict[str, str], part: str = "part", doc_id: str = "doc_id") -> DataFrame:
    """Effect of every filter at every place in every order of the filters.

    ``filters`` and the keys of ``outcomes`` are boolean columns of ``docs``: the
    document fails the filter, or has a trait whose loss is to be counted.  One row per
    ``part``, ``filter_order`` (the names joined) and ``step`` (from 1) counts the
    part's documents: ``kept`` after the step, ``removed`` in it, ``redundant``
    (failing, but removed earlier), ``unique_fails`` (failing this filter only),
    for each outcome those removed in the step, under the name that ``outcomes`` gives
    it, and ``shapley``, the removed documents added up over all orders.

    There are n! orders, so a handful of filters is meant.  Null flags count as
    false and a null ``part`` as an empty text.  Repeated rows count each.  A
    part without failing documents has rows of zeros; an empty table has no rows.
    """
    n, names = len(filters), list(outcomes)
    flag = [F.when(F.col(c), F.lit(1 << i)).otherwise(0) for i, c in enumerate([*filters, *names])]
    rows = docs.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(doc_id).alias("id"), sum(flag, F.lit(0)).alias("bits"))
    ranges = rows.repartitionByRange("part", "id").sortWithinPartitions("part", "id")
    postings = stored(ranges.mapInPandas(_postings(n, len(names)), "part string, docs long, lists array<array<int>>"), "postings")

    lost = [f"lost_{i}" for i in range(len(names))]
    sizes = postings.mapInPandas(_merges(n, len(names)), ", ".join(["part string, before int, filter int, docs long, removed long", *[f"{c} long" for c in lost]]))
    sizes = stored(sizes.groupBy("part", "before", "filter").agg(*[F.sum(c).alias(c) for c in ("docs", "removed", *lost)]), "sizes")

    others = F.bit_count("before")
    orders_alike = F.element_at(F.array(*[F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n)]), others + 1)
    alone = sizes.groupBy("part", "filter").agg(
        F.sum(F.when(F.col("before") == 0, F.col("removed"))).alias("failing"),
        F.sum(F.when(others == n - 1, F.col("removed"))).alias("unique_fails"), F.sum(F.col("removed") * orders_alike).alias("shapley"))
    steps = [("".join(filters[i] for i in order), step + 1, sum(1 << i for i in order[:step]), order[step])
             for order in permutations(range(n)) for step in range(n)]
    steps = F.broadcast(docs.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, filter int"))
    found = sizes.join(alone, ["part", "filter"]).join(steps, ["before", "filter"])
    so_far = F.sum("removed").over(Window.partitionBy("part", "filter_order").orderBy("step"))
    return found.select(
        "part", "filter_order", "step", (F.col("docs") - so_far).alias("kept"), "removed", (F.col("failing") - F.col("removed")).alias("redundant"),
        "unique_fails", *[F.col(c).alias(outcomes[name]) for c, name in zip(lost, names, strict=True)], "shapley")


def audit_text_filters(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Audit of the filters of :func:`text_failures` and of E, which removes
    texts that a document with a smaller id has too, removed or not.

    ``labels`` has the columns ``doc_id``, ``quality`` and ``toxic``; counted are
    lost documents of quality 1 (``good_lost``) and toxic ones (``toxic_lost``).  A
    document with several labels has a trait if any gives it.  A null text counts
    as empty.  Rows with a null id are never
    copies of others and have no labels.
    """
    whole = docs.select(F.col(doc_id).alias("doc_id"), F.col(part).alias("part"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    fails = text_failures(F.col("text"))
    judged = stored(whole.select("doc_id", "part", *text_key(F.col("text")), *[f.alias(name) for name, f in fails.items()]), "text-failures")
    traits = labels.groupBy(F.col("doc_id").alias("labelled")).agg(F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("bad"))
    judged = with_repeats(judged, "E")
    judged = judged.join(traits, judged.doc_id == traits.labelled, "left")
    return audit_filters(judged, [*fails, "E"], {"good": "good_lost", "bad": "toxic_lost"})
