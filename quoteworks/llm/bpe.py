"""Byte-level BPE encoding and decoding with a public vocabulary.

A text is cut into words by the vocabulary's split pattern and each word's
bytes are merged pair by pair, lowest rank first.  The ranks of a word's
adjacent pairs sit in a segment tree: its root is the leftmost pair of lowest
rank, and a merge changes three leaves, so a word of n bytes takes
O(n log n) steps however long it is.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer

from .common import tidy, unused_name

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters past Cyrillic: letters and digits are added to them with each Unicode version.
LATER = regex.compile(r"[^\x00-ԯ]")
UNRANKED = 1 << 30
WORDS_KEPT = 400_000
CELLS = 1 << 18  # tree leaves merged side by side
CHARS = 1 << 20  # characters encoded at a time


def _byte_of_character() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file:
    printable bytes stand for themselves, the others for U+0100 and on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encodes texts to token ids and ids back to text.

    ``path`` is a byte-level BPE file of the ``tokenizers`` library.  Special
    tokens of the file are recognised in a text, as that library does.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        of = _byte_of_character()
        ids = spec["model"]["vocab"]
        self.span = max(ids.values(), default=0) + 1
        self.bytes_of = {i: bytes(of[c] for c in token) for token, i in ids.items() if all(c in of for c in token)}
        self.id_of_byte = np.array([ids[c] for c, _ in sorted(of.items(), key=lambda x: x[1])])
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
        self.made_by_rank = np.array([ids[a + b] for a, b in pairs])
        keys = np.array([ids[a] * self.span + ids[b] for a, b in pairs])
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        found = "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))
        self.special_pattern = regex.compile(f"({found})") if found else None
        self.library = Tokenizer.from_file(path).pre_tokenizer
        self.same: dict[str, bool] = {}
        self.words = self._special_words()

    def _special_words(self) -> dict[str, bytes]:
        return {token: np.int32(i).tobytes() for token, i in self.special.items()}

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each adjacent pair (``UNRANKED`` if it never merges)."""
        key = left * self.span + right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == key) & (left >= 0) & (right >= 0), self.pair_ranks[at], UNRANKED)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as the bytes of 32-bit integers.  Words of similar length are merged side by
        side, one merge in each per step, every word with a tree of its own."""
        out = [b""] * len(words)
        sizes = np.array([max(2, 1 << (len(w) - 1).bit_length()) for w in words])
        for leaves in np.unique(sizes):
            rows = np.flatnonzero(sizes == leaves)
            for part in np.array_split(rows, -(-len(rows) * int(leaves) // CELLS)):
                ids = self._merge_block([words[i] for i in part], int(leaves))
                flat, ends = ids[ids >= 0].astype(np.int32).tobytes(), (4 * np.cumsum((ids >= 0).sum(1))).tolist()
                for row, a, b in zip(part.tolist(), [0, *ends], ends, strict=False):
                    out[row] = flat[a:b]
        return out

    def _merge_block(self, words: list[bytes], leaves: int) -> np.ndarray:
        """Positions 0 to ``leaves - 1`` hold a word's tokens; position ``leaves`` stands for "none"."""
        n = np.array([len(w) for w in words])
        ids = np.full((len(words), leaves + 1), -1, np.int64)
        ids[np.arange(leaves + 1) < n[:, None]] = self.id_of_byte[np.frombuffer(b"".join(words), np.uint8)]
        place = np.arange(leaves + 1)
        after = np.minimum(np.tile(place + 1, (len(words), 1)), leaves)
        after[np.arange(len(words)), n - 1] = leaves
        before = np.tile(np.where(place > 0, place - 1, leaves), (len(words), 1))
        tree = np.full((len(words), 2 * leaves), UNRANKED << 32, np.int64)
        tree[:, leaves:] = self._pairs(ids[:, :-1], ids[:, 1:]) << 32 | place[:-1]
        level = leaves
        while level > 1:
            level >>= 1
            tree[:, level : 2 * level] = tree[:, 2 * level : 4 * level].reshape(len(words), level, 2).min(2)
        while len(row := np.flatnonzero(tree[:, 1] < UNRANKED << 32)):
            rank, i = tree[row, 1] >> 32, tree[row, 1] & 0xFFFFFFFF
            gone = after[row, i]
            right, left = after[row, gone], before[row, i]
            ids[row, i], ids[row, gone] = self.made_by_rank[rank], -1
            after[row, i], before[row, right] = right, i
            first = left == leaves
            left = np.where(first, i, left)
            leaf = np.concatenate([gone, i, left])
            value = np.concatenate([
                np.full(len(row), UNRANKED),
                self._pairs(ids[row, i], ids[row, right]),
                np.where(first, self._pairs(ids[row, i], ids[row, right]), self._pairs(ids[row, left], ids[row, i])),
            ]) << 32 | leaf
            row3, node = np.tile(row, 3), leaf + leaves
            tree[row3, node] = value
            while node[0] > 1:
                node = node >> 1
                tree[row3, node] = np.minimum(tree[row3, 2 * node], tree[row3, 2 * node + 1])
        return ids

    def split(self, text: str) -> list[str]:
        """Words of a text.  The regex module and the tokenizers library know
        different Unicode versions; a text with a character that they class
        differently is split by the library's own rule."""
        for c in set(LATER.findall(text)):
            if c not in self.same:
                probe = f"a{c}{c}1{c}"
                theirs = [span for _, span in self.library.pre_tokenize_str(probe)]
                self.same[c] = theirs == [m.span() for m in SPLIT.finditer(probe)]
            if not self.same[c]:
                return [text[a:b] for _, (a, b) in self.library.pre_tokenize_str(text)]
        return SPLIT.findall(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        parts: list[list[str]] = []  # words of each text, special tokens among them
        for text in texts:
            words: list[str] = []
            for i, part in enumerate(self.special_pattern.split(text) if self.special_pattern else [text]):
                words += [part] if i % 2 else self.split(part)
            parts.append(words)
        known = self.words
        new = [w for w in set().union(*parts) if w not in known]
        if len(known) + len(new) > WORDS_KEPT:
            known.clear()
            known |= self._special_words()
            new = list(set().union(*parts) - known.keys())
        known.update(zip(new, self.merge([w.encode() for w in new]), strict=True))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in parts]

    def decode(self, ids: list[int]) -> str:
        """Text of the ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, kept by each Python worker."""
    return BytePairCodec(path)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids",
                 keep: Sequence[str] | None = None, decoded: str | None = None) -> DataFrame:
    """The columns ``keep`` (all, if not given) and an array column with the
    token ids of each whole text; with ``decoded``, also the text that the ids
    decode to, made in the same pass.

    A null or empty text has no tokens.  ``vocabulary`` is a file that every
    executor can open.  Columns named like an added one are replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in (ids, decoded)]
    source = unused_name(docs)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = codec(vocabulary)
        for whole in frames:
            ends = np.cumsum(whole[source].str.len().fillna(0).to_numpy()) // CHARS
            for frame in np.split(np.arange(len(whole)), np.flatnonzero(np.diff(ends)) + 1):
                part = whole.iloc[frame]
                found = words.encode(part[source].fillna("").tolist())
                back = {decoded: [words.decode(x.tolist()) for x in found]} if decoded else {}
                yield part.drop(columns=source).assign(**{ids: found}, **back)

    added = [StructField(ids, ArrayType(IntegerType())), *([StructField(decoded, StringType())] if decoded else [])]
    return docs.select(F.col(text).alias(source), *kept).mapInPandas(tidy(run), StructType([*[docs.schema[c] for c in kept], *added]))


def decode_texts(encoded: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of each row's token ids; null ids give an empty text.  A
    column named like ``text`` is replaced."""
    kept = encoded.drop(text)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode = codec(vocabulary).decode
        for frame in frames:
            yield frame.assign(**{text: ["" if t is None else decode(t.tolist()) for t in frame[ids]]})

    return kept.mapInPandas(run, StructType([*kept.schema.fields, StructField(text, StringType())]))
