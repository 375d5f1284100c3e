"""Short codes for vectors: each part of a vector becomes the number of the
nearest entry in that part's codebook.

Codebooks are fitted by Lloyd's rounds.  Vectors are kept in blocks, and each
block has a cover tree for every part position: the parts below a node lie
within its radius of its centre, and the centres of its children are at least
half that radius apart.  If an entry is nearer to a node's centre than all others
by more than twice the radius, it is the nearest to everything below, which is
then assigned at once with the help of running sums.  Other nodes pass the
question down, and only the parts in undecided leaves are compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from .common import fixed_point, stored

BLOCK_ROWS = 2_048
LEAF_ROWS = 16
BLOCK = ["rows", "points", "orders", "nodes"]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.square(a - b).sum(-1)


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of all ranges, one after another."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


@dataclass(frozen=True)
class CoverTree:
    """``order`` puts the points below each node side by side, its centre first.
    ``nodes`` has a row for each node, parents first and siblings together: where
    its points start and end, its squared radius, and its first child and their number."""

    order: np.ndarray
    nodes: np.ndarray

    @staticmethod
    def build(points: np.ndarray) -> CoverTree:
        order, nodes, at = np.arange(len(points)), [[0, len(points), 0, 0, 0]], 0
        while at < len(nodes):
            node = nodes[at]
            start, end = node[:2]
            rest = order[start:end]
            away = _squares(points[rest], points[rest[0]])
            node[2] = int(away.max())
            at += 1
            if end - start <= LEAF_ROWS or not node[2]:
                continue
            node[3], parts = len(nodes), []
            while True:
                near = 4 * away <= node[2]
                parts.append(rest[near])
                nodes.append([start, start + len(parts[-1]), 0, 0, 0])
                start, rest = start + len(parts[-1]), rest[~near]
                if not len(rest):
                    break
                away = _squares(points[rest], points[rest[0]])
            node[4] = len(parts)
            order[node[0] : end] = np.concatenate(parts)
        return CoverTree(order, np.array(nodes))

    def assign(self, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of every point, ties to the first one, and for each
        entry the number of its points followed by their sum.  ``points`` are in tree order."""
        upto = np.vstack([np.zeros(points.shape[1] + 1, np.int64), np.cumsum(np.insert(points, 0, 1, axis=1), axis=0)])
        label, sums = np.empty(len(points), np.int64), np.zeros((len(entries), points.shape[1] + 1), np.int64)
        asked = np.array([0])
        while len(asked):
            start, end, radius, child, children = self.nodes[asked].T
            away = _squares(points[start][:, None], entries)
            best, rows = away.argmin(1), np.arange(len(asked))
            nearest = np.sqrt(away[rows, best])
            away[rows, best] = np.iinfo(np.int64).max
            # the slack covers rounding of the roots; a tie is never settled here
            settled = (np.sqrt(away.min(1)) - nearest) * (1 - 1e-9) > 2 * np.sqrt(radius) + 1e-6
            np.add.at(sums, best[settled], upto[end[settled]] - upto[start[settled]])
            size = (end - start)[settled]
            label[_ranges(start[settled], size)] = np.repeat(best[settled], size)
            leaf = ~settled & (children == 0)
            single = _ranges(start[leaf], (end - start)[leaf])
            if len(single):
                label[single] = _squares(points[single][:, None], entries).argmin(1)
                np.add.at(sums, label[single], upto[single + 1] - upto[single])
            inner = ~settled & ~leaf
            asked = _ranges(child[inner], children[inner])
        return label, sums


def _trees(parts: int) -> Callable:
    """Task that packs rows into blocks, each with its points and a tree for each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                row, vector = batch.slice(first, BLOCK_ROWS).columns
                size = pc.list_value_length(vector).to_numpy()
                if size[0] % parts or (size != size[0]).any():
                    raise ValueError(f"vectors must have one length that can be cut into {parts} equal parts")
                points = vector.flatten().to_numpy().reshape(len(row), -1)
                trees = [CoverTree.build(p.astype(np.int64)) for p in np.split(points, parts, axis=1)]
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array([0, len(row)], pa.int32()), row), pa.array([points.tobytes()]),
                    pa.array([np.stack([t.order for t in trees]).astype(np.int16).tobytes()]),
                    pa.array([[t.nodes.tobytes() for t in trees]])], BLOCK)

    return run


def _parts(batch: pa.RecordBatch, row: int, codebooks: Sequence[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part position of a block: its points, their labels and the sums of each entry."""
    orders = np.frombuffer(batch["orders"][row].as_buffer(), np.int16).reshape(len(codebooks), -1)
    points = np.frombuffer(batch["points"][row].as_buffer(), np.int32).reshape(orders.shape[1], -1).astype(np.int64)
    for part, order, nodes, entries in zip(np.split(points, len(codebooks), axis=1), orders, batch["nodes"][row].values, codebooks, strict=True):
        tree = CoverTree(order, np.frombuffer(nodes.as_buffer(), np.int64).reshape(-1, 5))
        found, sums = tree.assign(part[order], entries)
        label = np.empty_like(found)
        label[order] = found
        yield part, label, sums


def _sums(codebooks: Sequence[np.ndarray]) -> Callable:
    """Task that adds up the points of each entry; a slot is one number of the result."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for row in range(len(batch)):
                sums = np.stack([sums for _, _, sums in _parts(batch, row, codebooks)])
                total = sums if total is None else total + sums
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["slot", "value"])

    return run


def _codes(codebooks: Sequence[np.ndarray]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                labels, error = [], 0
                for (part, label, _), entries in zip(_parts(batch, row, codebooks), codebooks, strict=True):
                    labels.append(label)
                    error = error + _squares(part, entries[label])
                codes = np.stack(labels, axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([
                    batch["rows"][row].values, pa.array([code.tobytes().hex() for code in codes]), pa.array(error)], ["row", "code", "error"])

    return run


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
                     vec_id: str = "vec_id", embedding: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The rows of ``vectors`` with ``code`` in place of the vector and ``error``,
    the squared distance to what the code stands for; and the codebooks, an array
    by part, entry and component.

    Components are taken as ``floor(256 * x)``.  A code has two hexadecimal
    digits for each part.  Each codebook starts as the parts of the ``entries``
    (at most 256) vectors with the smallest ids, and all its later entries are
    means, rounded down.  An entry that nothing is nearest to stays as it is; ties go to the first entry.

    Rows whose vector is null or empty or holds a null or non-finite component
    are left out; all others must have the same length.  Repeated rows count
    each.  Rows with a null id come last in the order of ids.  Columns named
    ``code`` and ``error`` are replaced.  Without rows, the codebooks are empty.
    """
    kept = [c for c in vectors.columns if c not in (embedding, "code", "error")]
    rows = vectors.select(F.struct(*kept).alias("row"), F.col(vec_id).alias("id"), fixed_point(F.col(embedding)).alias("vector")).where("size(vector) > 0")
    row = rows.schema["row"].dataType
    packed = StructType([StructField("rows", ArrayType(row)), StructField("points", BinaryType()), StructField("orders", BinaryType()),
                         StructField("nodes", ArrayType(BinaryType()))])
    blocks = stored(rows.drop("id").mapInArrow(_trees(parts), packed), "cover-trees")

    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    codebooks = np.array([r.vector for r in first], np.int64).reshape(len(first), parts, -1 if first else 0).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        sums = blocks.drop("rows").mapInArrow(_sums(codebooks), "slot long, value long").groupBy("slot").agg(F.sum("value").alias("value"))
        # as many rows as the codebooks have numbers, whatever the size of the table
        total = np.array([r.value for r in sums.orderBy("slot").collect()]).reshape(*codebooks.shape[:2], -1)
        count = total[:, :, :1]
        codebooks = np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), codebooks)

    coded = blocks.mapInArrow(_codes(codebooks), StructType([StructField("row", row), StructField("code", StringType()), StructField("error", LongType())]))
    return coded.select(*[F.col("row").getField(c).alias(c) for c in kept], "code", "error"), codebooks
