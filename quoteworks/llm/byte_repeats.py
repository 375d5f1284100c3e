"""Removal of long byte strings that occur more than once in the corpus.

The same strings must meet in one place without comparing all with all.  Every
window of ``length`` bytes is routed by its minimizer, the smallest hash among
its short substrings, which equal windows share.  Neighbouring windows with the
same minimizer travel as one piece.  A minimizer that occurs once has no
repeats, and pieces that are copies of each other as a whole are repeats.

Where pieces differ, as at the ends of every repeated passage, windows are
grouped by the bytes they have in common, and a run-length index of the rest
decides: a Burrows-Wheeler transform in which match lengths are sampled at the
ends of its runs and streamed through the text between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import group_starts, mixed, stored, text_key, whole_groups

LENGTH = 400
SEED_BYTES = 32  # of the substrings that minimizers are chosen from
STEP = 32  # windows in a block that shares a core
PLACE_BITS = 21
CHUNK = 1 << 20
INDEX_ROWS = 4_096  # blocks with one core that an index takes; more are counted window by window
BASE = 0x9E3779B97F4A7C15
DOC = ["doc_id", "key_a", "key_b"]


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    codes = np.random.default_rng(17).integers(0, 1 << 64, 256, np.uint64)
    factors = np.full((2, CHUNK + LENGTH * 2), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
    factors[:, 0] = 1
    return codes, np.multiply.accumulate(factors, axis=1)


class Hasher:
    """64-bit hashes of all substrings of a chunk of bytes."""

    def __init__(self, raw: np.ndarray):
        codes, (powers, self.inverse) = _tables()
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(codes[raw] * powers[: len(raw)], out=self.sums[1:])

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return mixed((self.sums[start + size] - self.sums[start]) * self.inverse[start])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values."""
    n = len(values) - width + 1
    whole = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    whole[: len(values)] = values
    blocks = whole.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(since[:n], upto[width - 1 : width - 1 + n])


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts, and where each text starts and ends."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def _pieces(length: int):
    """Task that cuts texts into pieces: neighbouring windows with the same
    minimizer, with the minimizer's place and a digest of all their bytes."""
    low = np.uint64((1 << PLACE_BITS) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            raw, ends = _bytes(batch["text"])
            for first in range(0, len(raw) - length + 1, CHUNK):
                part = raw[first : first + CHUNK + length - 1]
                hasher, at = Hasher(part), np.arange(len(part) - SEED_BYTES + 1)
                seeds = hasher.of(at, SEED_BYTES)
                place = (_sliding_min(seeds & ~low | at.astype(np.uint64), length - SEED_BYTES + 1) & low).astype(np.int64)
                window = first + np.arange(len(place))
                row = np.searchsorted(ends, window, side="right") - 1
                inside = np.flatnonzero(window + length <= ends[row + 1])
                row, place = row[inside], place[inside]
                new = group_starts(row, place)
                windows = np.diff(np.append(new, len(row)))
                start, row, place = inside[new], row[new], place[new]
                made = {
                    "start": start + first - ends[row], "windows": windows, "minimizer": seeds[place].view(np.int64),
                    "place": place + first - ends[row], "digest": hasher.of(start, windows + length - 1).view(np.int64)}
                yield pa.RecordBatch.from_arrays(
                    [*[batch[k].take(pa.array(row)) for k in DOC], *[pa.array(v) for v in made.values()]], [*DOC, *made])

    return run


def _blocks(length: int):
    """Task that cuts pieces into blocks of ``STEP`` windows, counted back from
    the minimizer so that equal windows fall into equal blocks.  A block has the
    hash of its core, the bytes that all its windows share, and the bytes on
    either side of it."""
    core = length - STEP + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                text = batch["text"][row].as_py().encode()
                start, count, place = (batch[c][row].values.to_numpy().astype(np.int64) for c in ("starts", "counts", "places"))
                low_block, blocks = (place - start - count + 1) // STEP, (place - start) // STEP
                blocks = blocks - low_block + 1
                piece = np.repeat(np.arange(len(start)), blocks)
                block = np.arange(len(piece)) - np.repeat(np.cumsum(blocks) - blocks, blocks) + low_block[piece]
                head = place[piece] - block * STEP  # the core starts where the block's last window does
                low = np.maximum(start[piece], head - STEP + 1)
                high = np.minimum(start[piece] + count[piece] - 1, head)
                cores = [xxhash.xxh3_64_intdigest(text[a : a + core], int(b)) for a, b in zip(head, block, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    *[pa.array([batch[k][row].as_py()] * len(low), batch[k].type) for k in DOC],
                    pa.array(np.array(cores, np.uint64).view(np.int64)), pa.array(low),
                    pa.array([text[a:b] for a, b in zip(low, head, strict=True)], pa.binary()),
                    pa.array([text[a:b] for a, b in zip(head + core, high + length, strict=True)], pa.binary()),
                ], [*DOC, "core", "at", "before", "after"])

    return run


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix array of a sequence of integers by prefix doubling."""
    n, h = len(text), 1
    _, rank = np.unique(text, return_inverse=True)
    while True:
        second = np.zeros(n, np.int64)
        second[: n - h] = rank[h:] + 1
        key = rank * (n + 1) + second
        order = np.argsort(key)
        step = np.concatenate([[0], np.cumsum(key[order[1:]] != key[order[:-1]])])
        rank = np.empty(n, np.int64)
        rank[order] = step
        h *= 2
        if step[-1] == n - 1 or h >= n:
            return order


def match_lengths(text: np.ndarray) -> np.ndarray:
    """Length of the longest string that starts at each position and also at another.

    The last symbol must occur nowhere else.  In the Burrows-Wheeler transform, a
    suffix inside a run continues the match of the suffix one position earlier,
    which is one longer.  So match lengths are measured only at the ends of runs,
    and streamed through the text from there.
    """
    order = suffix_array(text)
    transform = text[order - 1]
    edge = np.flatnonzero(transform[1:] != transform[:-1])
    at, best = np.arange(len(text)), np.zeros(len(text), np.int64)
    for ends, others, alone in ((order[edge + 1], order[edge], order[0]), (order[edge], order[edge + 1], order[-1])):
        length, alive = np.zeros(len(ends), np.int64), np.arange(len(ends))
        while len(alive):  # ends before the text does, as its last symbol matches nothing
            alive = alive[text[ends[alive] + length[alive]] == text[others[alive] + length[alive]]]
            length[alive] += 1
        sampled, measured = np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
        sampled[ends], measured[ends] = ends, length
        sampled[alone] = alone
        source = np.maximum.accumulate(sampled)
        best = np.maximum(best, measured[source] - (at - source))
    return best


def _indexed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows that occur twice, from an index over the blocks of many cores.
    Each block is its outer bytes around one symbol for its core."""
    for frame in whole_groups(frames, ["core"]):
        group = np.cumsum(np.isin(np.arange(len(frame)), group_starts(frame.core.to_numpy())))
        before, after = frame.before.str.len().to_numpy(), frame.after.str.len().to_numpy()
        joined = b"".join(x for pair in zip(frame.before, frame.after, strict=True) for x in (pair[0], b"-", pair[1], b"-"))
        text = np.frombuffer(joined, np.uint8).astype(np.int64)
        end = np.cumsum(before + after + 2)
        first = end - before - after - 2
        text[first + before] = 256 + group
        text[end - 1] = 256 + len(frame) + 1 + np.arange(len(frame))
        hit = np.flatnonzero(match_lengths(text) >= STEP)
        row = np.searchsorted(end, hit, side="right")
        new = group_starts(row, hit - np.arange(len(hit))) if len(hit) else hit
        found = frame[DOC].iloc[row[new]]
        yield found.assign(start=frame["at"].to_numpy()[row[new]] + hit[new] - first[row[new]], windows=np.diff(np.append(new, len(hit))))


def _windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every window of a block on its own, as the bytes around the core."""
    for frame in frames:
        count = (frame.before.str.len() + frame.after.str.len() + 2 - STEP).to_numpy()
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        out = frame.loc[frame.index.repeat(count), [*DOC, "core", "at", "before", "after"]]
        # led by the number of bytes before the core, which tells where the two sides meet
        rest = [bytes([len(b) - i]) + b[i:] + a[: STEP - 1 - (len(b) - i)] for b, a, i in zip(out.before, out.after, place, strict=True)]
        yield out[[*DOC, "core"]].assign(start=out["at"].to_numpy() + place, bytes=rest)


def repeated_windows(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of window starts whose ``length`` bytes also start elsewhere in the
    corpus: ``doc_id``, ``key_a``, ``key_b`` (digests of the text), ``start``, ``windows``."""
    id_kind = docs.schema[doc_id].dataType.simpleString()
    doc_kind = f"doc_id {id_kind}, key_a long, key_b long"
    keyed = docs.select(F.col(doc_id).alias("doc_id"), *text_key(F.col(text)), F.col(text).alias("text")).where(F.octet_length("text") >= length)
    pieces = keyed.mapInArrow(_pieces(length), f"{doc_kind}, start long, windows long, minimizer long, place long, digest long")
    pieces = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces")

    # most minimizers occur once; only the other pieces go on.  The counts are stored
    # so that Spark can split a common key of the joins over several tasks
    shared = pieces.groupBy("minimizer").agg(F.count("*").alias("n"), (F.min("digest") != F.max("digest")).alias("differ"))
    shared = stored(shared.where("n > 1").drop("n"), "shared-minimizers")
    met = stored(pieces.join(shared, "minimizer"), "pieces-that-meet")

    # one piece of each kind is enough to compare the kinds that share a minimizer
    kinds = met.groupBy("minimizer", "digest").agg(F.count("*").alias("copies"), F.min("piece").alias("one"))
    kinds = stored(kinds, "piece-kinds")
    met = stored(met.join(kinds, ["minimizer", "digest"]).where("copies > 1 or differ").select(
        *DOC, "start", "windows", "place", (F.col("copies") > 1).alias("copied"), F.expr("differ and piece = one").alias("compared")), "marked-pieces")
    copied = met.where("copied").select(*DOC, "start", "windows")
    compared = met.where("compared").groupBy(*DOC).agg(
        F.collect_list("start").alias("starts"), F.collect_list("windows").alias("counts"), F.collect_list("place").alias("places"))

    blocks = _with_text(keyed, stored(compared, "compared")).mapInArrow(
        _blocks(length), f"{doc_kind}, core long, at long, before binary, after binary")
    blocks = stored(blocks, "blocks")
    sizes = blocks.groupBy("core").agg(F.count("*").alias("n")).where("n > 1")
    shared = blocks.join(sizes, "core")
    few = shared.where(F.col("n") <= INDEX_ROWS).drop("n").repartition("core").sortWithinPartitions("core")
    found = few.mapInPandas(_indexed, f"{doc_kind}, start long, windows long")
    single = shared.where(F.col("n") > INDEX_ROWS).drop("n").mapInPandas(_windows, f"{doc_kind}, core long, start long, bytes binary")
    again = single.groupBy("core", "bytes").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    return copied.union(found).union(single.join(again, ["core", "bytes"]).select(*DOC, "start", F.lit(1).cast("long")))


def _with_text(keyed: DataFrame, lists: DataFrame, how: str = "inner") -> DataFrame:
    """Join per-document lists to the texts.  The lists grow with the corpus, so
    both sides are dealt by document whatever their size."""
    lists = lists.select(*[F.col(k).alias(f"of_{k}") for k in DOC], *[c for c in lists.columns if c not in DOC])
    same = keyed.doc_id.eqNullSafe(lists.of_doc_id) & (keyed.key_a == lists.of_key_a) & (keyed.key_b == lists.of_key_b)
    return keyed.join(lists.hint("merge"), same, how).drop(*[f"of_{k}" for k in DOC])


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (start and end of each removed run of
    UTF-8 bytes) and ``kept`` (the other bytes) of every row.

    Removed is each byte covered by a string of ``length`` bytes that also starts
    anywhere else, in the same text or another.  A null text counts as empty.
    Repeated rows are copies of each other.  Other columns are ignored.
    """
    spans = repeated_windows(docs, length, doc_id, text)
    spans = stored(spans.groupBy(*DOC).agg(F.collect_list("start").alias("starts"), F.collect_list("windows").alias("counts")), "repeats")
    keyed = docs.select(F.col(doc_id).alias("doc_id"), *text_key(F.col(text)), F.coalesce(text, F.lit("")).alias("text"))
    joined = _with_text(keyed, spans, "left").select("doc_id", "text", "starts", "counts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, starts, counts in zip(*(batch[c] for c in ("text", "starts", "counts")), strict=True):
                raw = text.as_py().encode()
                runs = []
                if starts.is_valid:
                    start, count = starts.values.to_numpy(), counts.values.to_numpy()
                    covered = np.zeros(len(raw) + 1, np.int32)
                    np.add.at(covered, start, 1)
                    np.subtract.at(covered, start + count + length - 1, 1)
                    covered = np.cumsum(covered[:-1]) > 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
                    runs = [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]
                    raw = np.frombuffer(raw, np.uint8)[~covered].tobytes()
                kept.append(raw)
                removed.append(runs)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.array([len(k) + sum(r["end"] - r["start"] for r in x) for k, x in zip(kept, removed, strict=True)], np.int64)),
                pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary()),
            ], ["doc_id", "n_bytes", "removed", "kept"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return joined.mapInArrow(run, f"doc_id {kind}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
