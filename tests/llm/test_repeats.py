"""Line runs, byte strings and similar texts against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quoteworks.llm import byte_repeats, line_runs, similar_texts

SCHEMA = "doc_id long, text string, lang string, key_a string"  # key_a clashes with an internal name


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, "mine") for i, t in rows], SCHEMA)


def invented_texts(seed, n):
    """Made-up texts: many share a passage, some repeat whole, some are odd."""
    rnd = random.Random(seed)

    def word():
        return rnd.choice(["alpha", "beta", "gamma", "d", "éé"]) + str(rnd.randrange(500))

    passage = " ".join(word() for _ in range(150))
    rows = []
    for i in range(n):
        text = " ".join(word() for _ in range(rnd.randrange(0, 160)))
        if i % 3 == 0:
            a = rnd.randrange(0, 400)
            text = text[:200] + passage[a : a + rnd.randrange(300, 640)] + text[200:]
        if i % 11 == 0 and rows:
            text = (rows[-1][1] or "") + " end"
        rows.append((i, "x" * rnd.randrange(390, 1200) if i % 19 == 0 else text))
    return [*rows, (None, None), (n, None), (n + 1, ""), (n + 2, "é" * 300), (n + 3, " \n\t"), (7, rows[7][1])]


def test_match_lengths():
    rnd = np.random.default_rng(1)
    for _ in range(40):
        text = np.append(rnd.integers(0, 3, rnd.integers(2, 90)), 99)
        suffixes = [tuple(text[i:]) for i in range(len(text))]

        def common(a, b):
            return next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))

        longest = [max(common(s, o) for j, o in enumerate(suffixes) if j != i) for i, s in enumerate(suffixes)]
        assert byte_repeats.match_lengths(text).tolist() == longest


def kept_bytes(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = Counter()
    for i, t in texts:
        covered = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if seen[t[k : k + length]] > 1:
                covered[k : k + length] = True
        out[i, bytes(np.frombuffer(t, np.uint8)[~covered])] += 1
    return out


@pytest.mark.parametrize("limit", [{}, {"INDEX_ROWS": 3}], ids=["indexed", "counted"])
def test_repeated_bytes(spark, monkeypatch, limit):
    for name, value in limit.items():
        monkeypatch.setattr(byte_repeats, name, value)
    rows = invented_texts(2, 90)
    got = byte_repeats.remove_repeated_bytes(frame(spark, rows)).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in got) == kept_bytes(rows, 400)
    assert all(r.n_bytes == len(r.kept) + sum(x.end - x.start for x in r.removed) for r in got)


@pytest.mark.parametrize("limit", [4096, 1])
def test_strings_that_differ_only_around_a_shared_core_stay(spark, monkeypatch, limit):
    monkeypatch.setattr(byte_repeats, "INDEX_ROWS", limit)
    rnd = random.Random(4)
    core = " ".join(f"word{rnd.randrange(10**6)}" for _ in range(40))[:340]
    # made-up texts of one window each: all differ, but only in how many bars stand on either side
    rows = [(i, "|" * i + core + "|" * (60 - i)) for i in range(61)]
    got = byte_repeats.remove_repeated_bytes(frame(spark, rows)).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in got) == kept_bytes(rows, 400)


def kept_lines(rows, min_words):
    """Every run of lines is tried: those with enough words whose first or last line is needed for that."""
    docs = [[(n, x.strip(), len(x.split())) for n, x in enumerate((t or "").split("\n")) if x.split()] for _, t in rows]
    runs, first = [], {}
    for d, lines in enumerate(docs):
        for i in range(len(lines)):
            for j in range(i, len(lines)):
                words = sum(x[2] for x in lines[i : j + 1])
                if words >= min_words:
                    key = tuple(x[1] for x in lines[i : j + 1])
                    runs.append((d, i, j, key))
                    first.setdefault(key, (d, i))
    gone = [set() for _ in docs]
    for d, i, j, key in runs:
        if first[key] < (d, i):
            gone[d] |= set(range(docs[d][i][0], docs[d][j][0] + 1))
    return {i: None if t is None else "\n".join(x for n, x in enumerate(t.split("\n")) if n not in g) for (i, t), g in zip(rows, gone, strict=True)}


def test_repeated_lines(spark):
    rnd = random.Random(5)
    lines = ["a", "b c", "d e f", "  ", "", "g", "a b c d e"]
    rows = [(i, "\n".join(rnd.choice(lines) for _ in range(rnd.randrange(0, 25)))) for i in range(50)] + [(50, None), (51, "")]
    got = line_runs.remove_repeated_runs(frame(spark, rows), min_words=9)
    assert got.columns == ["doc_id", "text", "lang", "key_a", "n_removed_lines"]
    assert {r.doc_id: r.text for r in got.collect()} == kept_lines(rows, 9)


def similar(rows, threshold=0.8):
    sets = [set(s.tolist()) for s in similar_texts.shingles(pa.array([t or "" for _, t in rows]))]
    links = [[j for j, o in enumerate(sets) if j != i and s & o and len(s & o) / len(s | o) >= threshold] for i, s in enumerate(sets)]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min([root[i], *(root[j] for j in links[i])]) for i in range(len(rows))]
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in root}
    return Counter((i, least[root[n]], len(links[n])) for n, (i, _) in enumerate(rows))


@pytest.mark.parametrize("block", [512, 4])
def test_similar_texts(spark, monkeypatch, block):
    monkeypatch.setattr(similar_texts, "BUCKET_BLOCK", block)
    monkeypatch.setattr(similar_texts, "FAMILY_BLOCK", block)
    rnd = random.Random(8)
    base = [f"w{rnd.randrange(300)}" for _ in range(120)]
    rows = []
    for i in range(45):  # near copies of one text at all distances around the threshold
        words = list(base)
        for _ in range(rnd.randrange(0, 6)):
            words[rnd.randrange(len(words))] = f"n{rnd.randrange(9)}"
        rows.append((i, " ".join(words)))
    rows += [(60 + i, t) for i, (_, t) in enumerate(invented_texts(3, 20))]
    got = similar_texts.similar_classes(frame(spark, rows)).collect()
    assert Counter(tuple(r) for r in got) == similar(rows)
    kept = similar_texts.keep_one_of_each(frame(spark, rows))
    assert {r.doc_id for r in kept.collect()} == {c for _, c, _ in similar(rows)}


def test_one_text_of_each_class_stays(spark):
    a, b = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    kept = similar_texts.keep_one_of_each(frame(spark, [(3, a), (5, a), (5, b), (9, b), (9, b + " end"), (None, a), (7, None)]))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(3, a), (5, b), (None, a), (7, None)])


def test_empty_tables(spark):
    empty = frame(spark, [])
    assert byte_repeats.remove_repeated_bytes(empty).count() == 0
    assert line_runs.remove_repeated_runs(empty).count() == 0
    assert similar_texts.similar_classes(empty).count() == 0
