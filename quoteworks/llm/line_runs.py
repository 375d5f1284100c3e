"""Removal of runs of lines that already appeared earlier in the corpus.

The corpus is one sequence of line ids.  A suffix array of it is built by
prefix doubling: the rank of a suffix by its first 2h lines follows from the
ranks of two suffixes by h lines.  Suffixes with equal rank form an interval
whose longest common prefix is at least that long, which is a repeated run; its
first member stays and the others are copies.

Which order the ranks impose is free, so a run's rank is the position of its
first occurrence.  That names the original, needs no global sort, and leaves
out every run that occurs once.  Doubling ends at the longest run that the word
limit asks for, since longer repeats are made of such runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .common import group_starts, small_side, stored, text_key, tidy

BLOCK_BYTES = 4 << 20
FIELDS = ["a", "b", "line_no", "ahead", "ahead_to", "behind", "behind_from"]
LINES = "array<struct<" + ",".join(f"{f}:bigint" for f in FIELDS) + ">>"
NO_LINE = "array(named_struct(" + ", ".join(f"'{f}', bigint(null)" for f in FIELDS) + "))"


def _line_table(texts: pa.Array, min_words: int) -> pa.Array:
    """For each text its lines with a word: 128-bit id, line number, and the number
    of lines and the far end of the shortest run with ``min_words`` words that
    starts (``ahead``) or ends (``behind``) there; 0 lines if the text has none."""
    split = pc.split_pattern(texts.cast(pa.large_string()), "\n")
    doc, line = pc.list_parent_indices(split).to_numpy(), pc.utf8_trim_whitespace(split.flatten())
    number = np.arange(len(doc)) - np.searchsorted(doc, doc)
    full = pc.greater(pc.binary_length(line), 0)
    keep = full.to_numpy(zero_copy_only=False)
    doc, number, line = doc[keep], number[keep], line.filter(full)
    words = pc.count_substring_regex(line, r"\S+").to_numpy().astype(np.int64)
    ids = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, line.cast(pa.large_binary()).to_pylist())), np.int64).reshape(-1, 2)
    upto = np.concatenate([[0], np.cumsum(words)])
    at = np.arange(len(doc))
    starts = np.searchsorted(doc, np.arange(len(texts) + 1))
    last = np.searchsorted(upto, upto[:-1] + min_words)  # first line end by which the run has enough words
    ahead = np.where(last <= starts[doc + 1], last - at, 0)
    first = np.searchsorted(upto, upto[1:] - min_words, side="right") - 1
    behind = np.where((first >= starts[doc]) & (upto[1:] >= min_words), at + 1 - first, 0)
    ahead_to = number[np.minimum(last, len(doc)) - 1]
    fields = [ids[:, 0], ids[:, 1], number, ahead, ahead_to, behind, number[np.maximum(first, 0)]]
    rows = pa.StructArray.from_arrays([pa.array(f.astype(np.int64)) for f in fields], FIELDS)
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), rows)


def _lines(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()) // BLOCK_BYTES
            starts = group_starts(size) if len(size) else []
            for a, b in zip(starts, [*starts[1:], len(size)], strict=True):
                part = batch.slice(a, b - a)
                lines = _line_table(pc.fill_null(part["text"], ""), min_words)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["key_a"], part["key_b"], lines], ["doc_id", "key_a", "key_b", "lines"])

    return run


def _ranked(runs: DataFrame, by: list[str]) -> DataFrame:
    """``pos`` and ``rank`` of runs that occur more than once; runs equal in ``by`` are the same."""
    first = runs.groupBy(*by).agg(F.min("pos").alias("rank"), F.count("*").alias("n")).where("n > 1").drop("n")
    return runs.join(first, by).select("pos", "rank")


def suffix_ranks(lines: DataFrame, depth: int) -> DataFrame:
    """Ranks of the suffixes by their first 1, 2, 4, ... lines, up to ``depth``.

    ``lines`` has the positions ``pos`` and line ids ``a``, ``b``; a position that
    is left out ends a text.  Returned are ``step`` (the rank counts 2**step
    lines), ``pos`` and ``rank``, for suffixes whose first lines occur elsewhere.
    """
    level = stored(_ranked(lines, ["a", "b"]), "ranks")
    found, step = level.withColumn("step", F.lit(0)), 0
    while 2 ** (step + 1) <= depth:
        later = level.select((F.col("pos") - 2**step).alias("pos"), F.col("rank").alias("second"))
        pairs = level.withColumnRenamed("rank", "first").join(later, "pos")
        level, step = stored(_ranked(pairs, ["first", "second"]), "ranks"), step + 1
        found = found.union(level.withColumn("step", F.lit(step)))
    return found


def repeated_runs(docs: DataFrame, min_words: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Runs of lines that occurred earlier, in the order of ``doc_id`` and line.

    Returned are ``doc_id``, ``key_a``, ``key_b`` (digests of the text),
    ``first_line`` and ``last_line``.  A run has at least ``min_words`` words and
    no more lines than that takes; a longer repeat comes as overlapping runs.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    keyed = docs.select(F.col(doc_id).alias("doc_id"), *text_key(F.col(text)), F.col(text).alias("text"))
    order = ["doc_id", "key_a", "key_b"]
    lines = (
        keyed.mapInArrow(tidy(_lines(min_words)), f"doc_id {kind}, key_a long, key_b long, lines {LINES}")
        .dropDuplicates(order)
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select(*order, F.expr(f"inline(concat(lines, {NO_LINE}))"))
        .withColumn("pos", F.monotonically_increasing_id())  # consecutive within a text, which is one row until here
    )
    lines = stored(lines, "lines").where("a is not null")
    runs = lines.where("ahead > 0").selectExpr(*order, "pos", "ahead lines", "line_no first_line", "ahead_to last_line").union(
        lines.where("behind > 0").selectExpr(*order, "pos - behind + 1", "behind", "behind_from", "line_no"))
    depth = runs.agg(F.max("lines")).first()[0] or 1
    ranks = stored(suffix_ranks(lines.select("pos", "a", "b"), depth), "suffix-ranks")

    # two overlapping prefixes of 2**step lines make up a run of any length
    start = ranks.withColumnRenamed("rank", "first")
    end = ranks.select("step", F.col("pos").alias("end_pos"), F.col("rank").alias("second"))
    placed = (
        runs.withColumn("step", F.length(F.bin("lines")) - 1).join(start, ["step", "pos"])
        .withColumn("end_pos", (F.col("pos") + F.col("lines") - F.pow(F.lit(2), F.col("step"))).cast("long"))
        .join(end, ["step", "end_pos"])
    )
    placed = stored(placed.select(*order, "pos", "lines", "first", "second", "first_line", "last_line"), "repeated-runs")
    same = ["lines", "first", "second"]
    original = placed.groupBy(*same).agg(F.min("pos").alias("original"))
    return placed.join(original, same).where("pos > original").select(*order, "first_line", "last_line").distinct()


def remove_repeated_runs(docs: DataFrame, min_words: int = 50, doc_id: str = "doc_id", text: str = "text",
                         removed: str = "n_removed_lines") -> DataFrame:
    """``docs`` without the lines that :func:`repeated_runs` finds, and their number.

    The first occurrence of a run, by ``doc_id`` and then line, stays; lines are
    compared without surrounding white space, and empty lines inside a removed
    run go with it.  Rows equal in ``doc_id`` and text are one document and keep
    the same lines.  A null text stays null.  A column named like ``removed`` is
    replaced.
    """
    runs = repeated_runs(docs, min_words, doc_id, text)
    spans = stored(runs.groupBy("doc_id", "key_a", "key_b").agg(
        F.collect_list("first_line").alias("first_lines"), F.collect_list("last_line").alias("last_lines")), "spans")
    spans = small_side(spans.withColumnRenamed("doc_id", "of_doc"))
    key_a, key_b = text_key(F.col(text))
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("own_doc"), key_a, key_b)
    joined = rows.join(spans, rows.own_doc.eqNullSafe(spans.of_doc) & (rows.key_a == spans.key_a) & (rows.key_b == spans.key_b), "left")
    kept = [c for c in docs.columns if c != removed]
    place = kept.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            first, last = columns.pop(-2), columns.pop()
            touched = first.is_valid()
            count, texts = np.zeros(len(batch), np.int64), []
            for row in np.flatnonzero(touched.to_numpy(zero_copy_only=False)):
                lines = columns[place][row].as_py().split("\n")
                gone = np.zeros(len(lines) + 1, np.int64)
                np.add.at(gone, first[row].values.to_numpy(), 1)
                np.subtract.at(gone, last[row].values.to_numpy() + 1, 1)
                stays = np.cumsum(gone)[:-1] == 0
                count[row] = len(lines) - stays.sum()
                texts.append("\n".join(line for line, stay in zip(lines, stays, strict=True) if stay))
            columns[place] = pc.replace_with_mask(columns[place], touched, pa.array(texts, columns[place].type))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(count)], [*kept, removed])

    schema = StructType([*[docs.schema[c] for c in kept], StructField(removed, LongType())])
    return joined.select(*[F.col("doc").getField(c).alias(c) for c in kept], "first_lines", "last_lines").mapInArrow(tidy(run), schema)
