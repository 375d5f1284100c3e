"""Quality rules from plain text counts and tokeniser fertility.

Markup, shouting, tables of odd tokens and repetition change how many characters
a token covers, how many characters fall back to single bytes and how evenly
tokens are used.  What is typical depends on the language, the vocabulary and
the length of a text, so it is taken from the documents themselves: quartiles of
each measure over texts of one language and about the same number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from .common import group_starts, mixed, small_side, stored, tidy

#: A text may lie this many standard deviations from the median of its peers.
DEVIATIONS = 3.0
#: Standard deviation of the length (characters) and information (bits) of single
#: tokens.  Means over n tokens vary by 1 / sqrt(n) of it by chance alone.
TOKEN_DEVIATION = 2.0
BYTE_SHARE_SLACK = 0.1
#: In a language that the vocabulary was not made for, clean text can need twice as
#: many tokens as others of its script, and many of its letters can be bytes.
FOREIGN_CHARS, FOREIGN_BYTE_SHARE_SLACK = 0.5, 0.5
MIN_PEERS = 30  # quartiles of fewer texts say little
SYMBOLS = b"#*$%&|<>"
#: First bytes of the UTF-8 letters of scripts other than Latin.
SCRIPTS = {
    "greek": (0xCE, 0xCF), "cyrillic": (0xD0, 0xD4), "hebrew": (0xD6, 0xD7), "arabic": (0xD8, 0xDB),
    "indic": (0xE0, 0xE0), "east asian": (0xE3, 0xE9), "hangul": (0xEA, 0xED),
}
WINDOW = 5
BLOCK_BYTES = 2 << 20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["chars_per_token", "byte_share", "token_entropy"]


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray, float]:
    """The tokeniser, which pieces are single bytes, and the length that three
    quarters of its pieces do not exceed."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    is_byte = np.array([pieces.is_byte(i) for i in range(pieces.vocab_size())])
    lengths = [len(pieces.id_to_piece(int(i)).lstrip("\u2581")) for i in np.flatnonzero(~is_byte)]
    return pieces, is_byte, float(np.quantile(lengths, 0.75))


def _sums(of: np.ndarray, values: np.ndarray | None, n: int) -> np.ndarray:
    return np.bincount(of, values, n)


def measure(texts: pa.Array, vocabulary: str) -> dict[str, np.ndarray]:
    """All counts and measures of an array of texts without nulls."""
    n = len(texts)
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    marks = np.concatenate([[0], np.cumsum(np.isin(raw, np.frombuffer(SYMBOLS, np.uint8)))])
    found = {"n_symbols": marks[ends[1:]] - marks[ends[:-1]]}

    lines = pc.split_pattern(texts, "\n")
    doc, line = pc.list_parent_indices(lines).to_numpy(), lines.flatten()
    worded = pc.not_equal(pc.ascii_trim_whitespace(line), "").to_numpy(zero_copy_only=False)
    code = line.dictionary_encode().indices.to_numpy().astype(np.int64)
    again = pd.Series((doc << 32 | code)[worded]).duplicated().to_numpy()
    found["n_dup_lines"] = _sums(doc[worded][again], None, n)

    split = pc.ascii_split_whitespace(texts)
    doc, word = pc.list_parent_indices(split).to_numpy(), split.flatten()
    full = pc.greater(pc.binary_length(word), 0)
    doc, word = doc[full.to_numpy(zero_copy_only=False)], word.filter(full).dictionary_encode()
    code, words = word.indices.to_numpy().astype(np.int64), word.dictionary
    found["n_words"] = _sums(doc, None, n)
    chars = pc.utf8_length(words).to_numpy().astype(np.int64)
    found["word_chars"] = _sums(doc, chars[code], n).astype(np.int64)

    # a word repeats if any window of five words over it occurs twice in the text
    repeated = np.zeros(len(code) + 1, np.int64)
    if len(code) >= WINDOW:
        m = len(code) - WINDOW + 1
        window = mixed(doc[:m].astype(np.uint64))
        for i in range(WINDOW):
            window = mixed(window * np.uint64(31) + code[i : i + m].astype(np.uint64))
        start = np.flatnonzero(doc[:m] == doc[WINDOW - 1 :])
        start = start[pd.Series(window[start]).duplicated(keep=False).to_numpy()]
        np.add.at(repeated, start, 1)
        np.subtract.at(repeated, start + WINDOW, 1)
    found["n_repeat_words"] = _sums(doc, np.cumsum(repeated)[:-1] > 0, n).astype(np.int64)

    pieces, is_byte, _ = _vocabulary(vocabulary)
    tokens = pieces.encode(words.to_pylist(), num_threads=1) if len(words) else []
    size = np.array([len(t) for t in tokens], np.int64)
    flat = np.fromiter((i for t in tokens for i in t), np.int64, size.sum())
    first = np.cumsum(size) - size
    each = size[code]
    total = _sums(doc, each, n)
    at = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat(first[code], each)
    used = flat[at]
    owner = np.repeat(doc, each)
    key = np.sort(owner * len(is_byte) + used)
    begin = group_starts(key)
    times = np.diff(np.append(begin, len(key)))
    some = np.maximum(total, 1)
    spread = _sums(key[begin] // len(is_byte), times * np.log2(np.maximum(times, 1)), n)
    found["n_tokens"] = total.astype(np.int64)
    found["chars_per_token"] = found["word_chars"] / some
    found["byte_share"] = _sums(owner, is_byte[used], n) / some
    found["token_entropy"] = np.log2(some) - spread / some
    return found


def _scripts(texts: pa.Array, word_chars: np.ndarray) -> pa.Array:
    """The script of most characters of each text, where Latin is all that no other has."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    at = ends[0] + np.flatnonzero(raw[ends[0] : ends[-1]] >= 0xCE)
    owner, lead = np.searchsorted(ends, at, side="right") - 1, raw[at]
    others = [_sums(owner[(lead >= a) & (lead <= b)], None, len(texts)) for a, b in SCRIPTS.values()]
    return pa.array(np.array(["latin", *SCRIPTS])[np.argmax([word_chars - sum(others), *others], axis=0)])


def _typical(measured: DataFrame) -> DataFrame:
    """Quartiles of each measure over the distinct texts of each language, and of
    each script, and size that pass the plain counts.  They hold up to the next size with enough texts,
    and the first also for smaller texts.  Values are rounded, so that the
    state of a group stays small."""
    groups = F.array(*[F.struct(F.lit(c).alias("by"), F.col(c).cast("string").alias("group")) for c in ("_lang", "_script")])
    texts = measured.where("not base_failed").select("_lang", "_script", "_size", "n_tokens", *[F.round(c, 3).alias(c) for c in MEASURES])
    texts = texts.distinct().select("*", F.inline(groups))
    quartiles = [F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(c) for c in MEASURES]
    found = texts.groupBy("by", "group", "_size").agg(F.count("*").alias("peers"), *quartiles).where(F.col("peers") >= MIN_PEERS)
    sizes = Window.partitionBy("by", "group").orderBy("_size")
    return found.select(
        "by", "group", F.when(F.lag("_size").over(sizes).isNotNull(), F.col("_size")).otherwise(0).alias("first"),
        F.coalesce(F.lead("_size").over(sizes), F.lit(1 << 20)).alias("end"), F.struct("_size", *MEASURES).alias("typical"))


def _outside(typical: Column, foreign: bool = False) -> Column:
    """Whether a text lies outside the band of its peers; null without peers.
    ``foreign`` peers share only its script.

    Few characters a token are a fault, many only if tokens are longer than most
    pieces of the vocabulary, as in ruled lines and lists of key words: ordinary
    prose must not fail because other texts of the corpus fit the vocabulary less.
    Entropy grows with length, so that of longer texts does not bind shorter ones.
    """
    chance = TOKEN_DEVIATION / F.sqrt(F.greatest("n_tokens", F.lit(1)))
    above = {c: F.col(c) - typical[c][1] for c in MEASURES}
    spread = {c: (typical[c][2] - typical[c][0]) / 1.349 for c in MEASURES}  # of a normal distribution
    slack = {c: DEVIATIONS * F.greatest(spread[c], chance) for c in MEASURES}
    fewest = typical["chars_per_token"][1] * (FOREIGN_CHARS if foreign else 1.0) - slack["chars_per_token"]
    byte_slack = FOREIGN_BYTE_SHARE_SLACK if foreign else BYTE_SHARE_SLACK
    return ((F.col("chars_per_token") < fewest)
            | (F.col("_long_tokens") & (above["chars_per_token"] > slack["chars_per_token"]))
            | ((F.col("_size") >= typical["_size"]) & (above["token_entropy"] < -slack["token_entropy"]))
            | (above["byte_share"] > F.greatest(DEVIATIONS * spread["byte_share"], F.lit(byte_slack))))


def judge_quality(docs: DataFrame, vocabulary: str, text: str = "text", lang: str = "lang",
                  keep: Sequence[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all, if not given) and the counts, measures and
    verdict of every whole text.

    Words are runs of characters other than ASCII white space.  Added are
    ``n_words``, ``word_chars``, ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines``
    (lines with a word that equal an earlier one), ``n_repeat_words`` (words in
    five-word windows found twice), the three measures, ``base_failed`` (under
    10 words, or over 20 % repeated) and ``kept``.  ``vocabulary`` is a
    sentencepiece model file that every executor can open.

    The measures are judged against texts of the same language, null being one,
    and about the same number of tokens; all texts are measured and stored for
    that before any is judged.  A language without ``MIN_PEERS`` different texts of one size is
    judged, more loosely, against all texts of its script; if these are too few
    as well, only ``base_failed`` decides.  A null text counts as empty and is not kept.
    Columns named like an added one are replaced.
    """
    added = [*COUNTS, "n_tokens", *MEASURES, "base_failed"]
    hidden = ["_long_tokens", "_size", "_script"]
    kinds = [*[LongType()] * 6, *[DoubleType()] * 3, *[BooleanType()] * 2, LongType(), StringType()]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in [*added, "kept"]]
    # the kept columns travel inside one, where their names clash with no other
    rows = docs.select(F.struct(*kept).alias("doc"), F.col(lang).alias("_lang"), *([] if text in kept else [F.col(text).alias("text")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch["doc"].field(text) if text in kept else batch["text"]
            size = np.cumsum(pc.fill_null(pc.binary_length(whole), 0).to_numpy()) // BLOCK_BYTES
            starts = group_starts(size) if len(size) else []
            for a, b in zip(starts, [*starts[1:], len(size)], strict=True):
                part, texts = batch.slice(a, b - a), pc.fill_null(whole.slice(a, b - a), "")
                found = measure(texts, vocabulary)
                found["base_failed"] = (found["n_words"] < 10) | (100 * found["n_repeat_words"] > 20 * found["n_words"])
                found["_long_tokens"] = found["chars_per_token"] > _vocabulary(vocabulary)[2]
                found["_size"] = (2 * np.log2(np.maximum(found["n_tokens"], 1))).astype(np.int64)
                found["_script"] = _scripts(texts, found["word_chars"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], part["_lang"], *[pa.array(found[c]) for c in [*added, *hidden]]], ["doc", "_lang", *added, *hidden])

    new = [StructField(c, k) for c, k in zip([*added, *hidden], kinds, strict=True)]
    measured = stored(rows.mapInArrow(tidy(run), StructType([*rows.schema.fields[:2], *new])), "measured-texts")
    typical = stored(_typical(measured), "typical-measures")

    def peers(df: DataFrame, by: str) -> DataFrame:
        bands = typical.where(F.col("by") == by).select(*[F.col(c).alias(f"{by}_{c}") for c in ("group", "first", "end", "typical")])
        same = F.col(by).cast("string").eqNullSafe(F.col(f"{by}_group"))
        return df.join(small_side(bands), same & (F.col("_size") >= F.col(f"{by}_first")) & (F.col("_size") < F.col(f"{by}_end")), "left")

    judged = peers(peers(measured, "_lang"), "_script")
    outside = F.coalesce(_outside(F.col("_lang_typical")), _outside(F.col("_script_typical"), foreign=True), F.lit(False))
    return judged.select(*[F.col("doc").getField(c).alias(c) for c in kept], *added, (~F.col("base_failed") & ~outside).alias("kept"))
