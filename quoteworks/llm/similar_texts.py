"""Similarity join of texts on the Jaccard measure of their word shingles.

Texts that share a band of MinHash values are candidates.  Their signatures are
compared a few values at a time, and a pair is dropped as soon as the posterior
probability that its similarity reaches the threshold falls below a tolerance.
The texts that remain linked form families, within which similarities are
computed exactly from the shingles.

Texts with the same shingles are one class and enter the join once.  Buckets
and families of any size are cut into blocks that are compared pair by pair of
blocks in separate tasks; tasks return stars and counts, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import group_starts, mixed, small_side, stored, text_key, tidy, whole_groups
from .components import connected, local_roots

WORDS = 5
BANDS, BAND_ROWS = 24, 5  # misses a pair of similarity 0.8 once in 13,000
VALUES = BANDS * BAND_ROWS
STEP = 24  # signature values compared between two looks at the posterior
BUCKET_BLOCK, FAMILY_BLOCK = 512, 256
COLUMNS = 8192  # shingles compared at a time
BLOCK_BYTES = 4 << 20


@cache
def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For 1, 2, ... compared steps, the fewest equal values with which the
    similarity still reaches ``threshold`` with probability ``tolerance``,
    given a uniform prior.

    After m of n equal values the posterior is Beta(m + 1, n - m + 1), whose
    upper tail is the probability of at most m successes in n + 1 trials.
    """
    found = []
    for n in range(STEP, VALUES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        found.append(m)
    return found


def shingles(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's five-word shingles, in
    lower case.  A text of fewer words has one shingle, an empty one has none."""
    split = pc.utf8_split_whitespace(pc.utf8_lower(texts.cast(pa.large_string())))
    doc, word = pc.list_parent_indices(split).to_numpy(), split.flatten()
    full = pc.greater(pc.binary_length(word), 0)
    doc, word = doc[full.to_numpy(zero_copy_only=False)], word.filter(full).dictionary_encode()
    each = np.array([xxhash.xxh3_64_intdigest(w) for w in word.dictionary.to_pylist()], np.uint64)
    hashed = each[word.indices.to_numpy()] if len(each) else each
    starts = np.searchsorted(doc, np.arange(len(texts) + 1))
    rolled = np.zeros(len(hashed), np.uint64)
    for i in range(WORDS):
        rolled[: len(hashed) - i] = mixed(rolled[: len(hashed) - i] * np.uint64(31) + hashed[i:])
    out = []
    for a, b in zip(starts, starts[1:], strict=False):
        if b - a >= WORDS or b == a:
            out.append(np.unique(rolled[a : max(a, b - WORDS + 1)]))
        else:
            out.append(mixed(np.array([xxhash.xxh3_64_intdigest(hashed[a:b].tobytes())], np.uint64)))
    return out


def signature(found: np.ndarray) -> np.ndarray:
    """Minimum of each of ``VALUES`` hash functions over a text's shingles."""
    low = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    factors = np.random.default_rng(7).integers(0, 1 << 32, (2, VALUES, 1), np.uint32)
    values = (found >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 1024):
        np.minimum(low, (values[i : i + 1024] * (factors[0] | 1) + factors[1]).min(1), out=low)
    return low


def _blocks(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    size = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy()) // BLOCK_BYTES
    starts = group_starts(size) if len(size) else []
    for a, b in zip(starts, [*starts[1:], len(size)], strict=True):
        yield batch.slice(a, b - a)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _blocks(batch, "text"):
            sets = shingles(pc.fill_null(part["text"], ""))
            digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            values = [signature(s) for s in sets]
            made = [digests, [v.tobytes() for v in values], [v.astype(np.uint16).tobytes() for v in values]]
            keep = [n for n in part.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays(
                [*[part[n] for n in keep], *[pa.array(x, pa.binary()) for x in made]], [*keep, "shingle_set", "values", "brief"])


def _band_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        values = np.frombuffer(b"".join(frame["values"]), np.uint32).reshape(-1, BANDS, BAND_ROWS)
        key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(frame), 1))
        for i in range(BAND_ROWS):
            key = mixed(key * np.uint64(31) + values[:, :, i])
        yield pd.DataFrame({"bucket": key.ravel().view(np.int64), "text_id": np.repeat(frame.text_id.to_numpy(), BANDS)})


def _in_blocks(members: DataFrame, group: str, rows: int) -> DataFrame:
    """Repeat the members of each group for every pair of blocks that theirs is
    in; ``low`` and ``high`` name the pair and ``block`` the member's own."""
    sizes = members.groupBy(group).agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / rows)
    own = F.pmod(F.xxhash64("text_id"), blocks).cast("int")
    return (
        members.join(sizes, group)
        .select(*members.columns, own.alias("block"), F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))).alias("other"))
        .select(*members.columns, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )


def _together(members: DataFrame, group: str) -> DataFrame:
    return members.repartition(group, "low", "high").sortWithinPartitions(group, "low", "high")


def _plausible_links(threshold: float, tolerance: float):
    """Task that compares signatures within buckets and returns a star for each
    set of texts that plausible pairs connect."""
    needed = least_matches(threshold, tolerance)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["bucket", "low", "high"]):
            values = np.frombuffer(b"".join(frame["brief"]), np.uint16).reshape(len(frame), VALUES)
            starts = group_starts(frame.bucket.to_numpy(), frame.low.to_numpy(), frame.high.to_numpy())
            group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(frame))))
            block, crossed = frame.block.to_numpy(), (frame.low != frame.high).to_numpy()
            left, right = [], []
            apart = 1
            while len(a := np.flatnonzero(group[apart:] == group[:-apart])):
                b = a + apart
                new = ~crossed[a] | (block[a] != block[b])
                a, b = a[new], b[new]
                equal = np.zeros(len(a), np.int64)
                for i, least in enumerate(needed):
                    equal += (values[a, i * STEP : (i + 1) * STEP] == values[b, i * STEP : (i + 1) * STEP]).sum(1)
                    a, b, equal = a[equal >= least], b[equal >= least], equal[equal >= least]
                left.append(a)
                right.append(b)
                apart += 1
            if left:
                root = local_roots(len(frame), np.concatenate(left), np.concatenate(right))
                ids, linked = frame.text_id.to_numpy(), root != np.arange(len(root))
                yield pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    return run


def _similar(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of shingle sets reach the threshold."""
    size = np.array([len(s) for s in sets])
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), size)
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    for first in range(0, code[-1] + 1, COLUMNS):
        a, b = np.searchsorted(code, [first, first + COLUMNS])
        held = np.zeros((len(sets), min(COLUMNS, code[-1] + 1 - first)), np.float32)
        held[owner[a:b], code[a:b] - first] = 1
        shared += held @ held.T
    similar = shared / (size[:, None] + size - shared) >= threshold
    np.fill_diagonal(similar, False)
    return similar


def _exact_links(threshold: float):
    """Task that compares shingle sets within families; returns each text's
    number of linked documents and a star for each linked set."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, ["family", "low", "high"], rows=2_000):
            starts = group_starts(frame.family.to_numpy(), frame.low.to_numpy(), frame.high.to_numpy())
            ids, docs, block = frame.text_id.to_numpy(), frame.n_docs.to_numpy(), frame.block.to_numpy()
            root, links = ids.copy(), np.zeros(len(ids), np.int64)
            for a, b in zip(starts, [*starts[1:], len(ids)], strict=True):
                similar = _similar([np.frombuffer(s, np.uint64) for s in frame.shingles.iloc[a:b]], threshold)
                if frame.low.iloc[a] != frame.high.iloc[a]:
                    similar &= block[a:b, None] != block[None, a:b]
                links[a:b] = similar @ docs[a:b]
                root[a:b] = ids[a + local_roots(b - a, *np.nonzero(similar))]
            yield pd.DataFrame({"text_id": ids, "linked": root, "links": links})

    return run


def _shingle_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _blocks(batch, "text"):
            found = [s.tobytes() for s in shingles(pc.fill_null(part["text"], ""))]
            keep = [n for n in part.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*[part[n] for n in keep], pa.array(found, pa.binary())], [*keep, "shingles"])


def similar_classes(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-5,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every row of ``docs``.

    Documents are linked if the Jaccard similarity of their sets of five-word
    shingles is at least ``threshold``; ``n_links`` counts a document's links
    and ``class_id`` is the smallest ``doc_id`` that links lead to.  Repeated
    rows are copies of each other.  Texts without words, null among them, have
    no links and are classes of their own.  Other columns are ignored.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    keyed = docs.select(F.col(doc_id).alias("doc_id"), *text_key(F.col(text)), F.col(text).alias("text"))
    signed = stored(keyed.mapInArrow(
        tidy(_sign), f"doc_id {kind}, key_a long, key_b long, shingle_set binary, values binary, brief binary"), "signatures")
    texts = (
        signed.where("shingle_set is not null").groupBy("shingle_set")
        .agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc"), F.min(F.struct("key_a", "key_b")).alias("key"),
             F.first("values").alias("values"), F.first("brief").alias("brief"))
        .select(F.monotonically_increasing_id().alias("text_id"), "shingle_set", "n_docs", "first_doc", "key.*", "values", "brief")
    )
    texts = stored(texts, "distinct-texts")

    buckets = texts.select("text_id", "values").mapInPandas(_band_keys, "bucket long, text_id long")
    buckets = _in_blocks(buckets, "bucket", BUCKET_BLOCK).join(texts.select("text_id", "brief"), "text_id")
    plausible = _together(buckets, "bucket").mapInPandas(tidy(_plausible_links(threshold, tolerance)), "a long, b long")
    families = connected(plausible).select(F.col("node").alias("text_id"), F.col("root").alias("family"))
    wanted = stored(families.join(texts, "text_id").select("family", "text_id", "n_docs", "key_a", "key_b"), "families")

    sets = keyed.join(small_side(wanted), ["key_a", "key_b"]).select("family", "text_id", "n_docs", "text")
    sets = sets.mapInArrow(tidy(_shingle_column), "family long, text_id long, n_docs long, shingles binary").dropDuplicates(["text_id"])
    sets = _in_blocks(stored(sets, "shingle-sets"), "family", FAMILY_BLOCK)
    linked = _together(sets, "family").mapInPandas(tidy(_exact_links(threshold)), "text_id long, linked long, links long")
    linked = stored(linked, "links")

    roots = connected(linked.select(F.col("text_id").alias("a"), F.col("linked").alias("b")))
    placed = (
        texts.select("text_id", "shingle_set", "n_docs", "first_doc")
        .join(linked.groupBy("text_id").agg(F.sum("links").alias("links")), "text_id")
        .join(roots.withColumnRenamed("node", "text_id"), "text_id", "left")
        .withColumn("root", F.coalesce("root", "text_id"))
    )
    placed = stored(placed, "placed")
    first = placed.groupBy("root").agg(F.min("first_doc").alias("class_id"))
    linked_sets = placed.join(first, "root").select("shingle_set", "class_id", "links")
    copies = texts.select("shingle_set", "n_docs", "first_doc").join(linked_sets, "shingle_set", "left")
    classes = copies.select("shingle_set", F.coalesce("class_id", "first_doc").alias("class_id"),
                            (F.coalesce("links", F.lit(0)) + F.col("n_docs") - 1).alias("n_links"))
    return signed.select("doc_id", "shingle_set").join(classes, "shingle_set", "left").select(
        "doc_id", F.when(F.col("shingle_set").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one text of each class of :func:`similar_classes`, the one
    with the smallest ``doc_id``.

    Rows equal in ``doc_id`` and text stay or go together; a ``doc_id`` with
    several texts loses only those whose class has an earlier one.  Rows without
    a ``doc_id`` stay.
    """
    def row(df: DataFrame) -> Column:
        key_a, key_b = text_key(df[text])
        return F.when(df[doc_id].isNotNull(), F.struct(df[doc_id].alias("id"), key_a, key_b))

    classes = similar_classes(docs.select(row(docs).alias("row"), F.col(text).alias("text")), threshold, doc_id="row")
    gone = small_side(stored(classes.where("doc_id <> class_id").select(F.col("doc_id").alias("gone")).distinct(), "duplicates"))
    return docs.join(gone, row(docs) == gone["gone"], "left_anti")
