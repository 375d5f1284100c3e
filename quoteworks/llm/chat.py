"""Chat formatting with a loss mask over the assistant's words.

A conversation is rendered whole and encoded once.  Control strings are single
tokens, so no token reaches across the edge of a turn, and the tokens to train
on are found by binary search of the turns' text spans among token offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

START, BODY, END = "<|turn|>", "<|says|>", "<|end|>"
ESCAPE = "␛"
CONTROL = re.compile(r"<(?=\|\w*\|>)")
TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}", re.S)


def escaped(text: str) -> str:
    """Text in which no control string is left: ``ESCAPE`` becomes ``ESCAPE 0``
    and the ``<`` of anything like ``<|word|>`` is followed by ``ESCAPE 1``."""
    return CONTROL.sub(f"<{ESCAPE}1", text.replace(ESCAPE, ESCAPE + "0"))


def unescaped(text: str) -> str:
    return text.replace(ESCAPE + "1", "").replace(ESCAPE + "0", ESCAPE)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([START, BODY, END])
    return tokenizer


def render(roles: list[str], texts: list[str]) -> tuple[str, np.ndarray]:
    """The formatted conversation and the start and end of each turn's text in it."""
    parts, spans, at = [], [], 0
    for role, text in zip(roles, texts, strict=True):
        head, body = START + escaped(role) + BODY, escaped(text)
        parts += [head, body, END]
        spans.append((at + len(head), at + len(head) + len(body)))
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def loss_mask(spans: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """True for tokens that lie in one of the sorted, disjoint ``spans``."""
    if not len(spans):
        return np.zeros(len(offsets), bool)
    at = np.searchsorted(spans[:, 0], offsets[:, 0], side="right") - 1
    return (at >= 0) & (offsets[:, 1] <= spans[np.maximum(at, 0), 1])


def format_chats(turns: DataFrame, vocabulary: str, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text, ``token_ids`` and ``loss_mask``.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``;
    others are ignored.  Rows are ordered by turn, then role and text, nulls
    first; repeated rows are repeated turns.  Null roles and texts are empty, and rows with a null ``conv_id`` form
    one conversation.  ``vocabulary`` is a file of the ``tokenizers`` library
    that every executor can open.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(vocabulary)
        for frame in frames:
            rows = []
            for conv, roles, texts in frame.itertuples(index=False):
                formatted, spans = render(list(roles), list(texts))
                encoded = tokenizer.encode(formatted, add_special_tokens=False)
                offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2)
                trained = spans[np.array([r == trained_role for r in roles], bool)]
                rows.append((conv, formatted, encoded.ids, loss_mask(trained, offsets)))
            yield pd.DataFrame(rows, columns=["conv_id", "formatted", "token_ids", "loss_mask"]).astype({"conv_id": frame.conv_id.dtype})

    kind = turns.schema["conv_id"].dataType.simpleString()
    return whole.mapInPandas(run, f"conv_id {kind}, formatted string, token_ids array<int>, loss_mask array<boolean>")


def read_chats(formatted: DataFrame, vocabulary: str) -> DataFrame:
    """Read conversations back: ``roles``, ``texts`` and ``trained_text``, which
    is decoded from the tokens under the loss mask."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(vocabulary)
        for frame in frames:
            turns = [[(unescaped(r), unescaped(t)) for r, t in TURN.findall(x)] for x in frame.formatted]
            yield pd.DataFrame({
                "conv_id": frame.conv_id,
                "formatted": frame.formatted,
                "roles": [[r for r, _ in x] for x in turns],
                "texts": [[t for _, t in x] for x in turns],
                "trained_text": [
                    unescaped(tokenizer.decode(ids[mask.astype(bool)].tolist(), skip_special_tokens=False)) if len(ids) else ""
                    for ids, mask in zip(frame.token_ids, frame.loss_mask, strict=True)
                ],
            })

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInPandas(
        run, f"conv_id {kind}, formatted string, roles array<string>, texts array<string>, trained_text string"
    )
