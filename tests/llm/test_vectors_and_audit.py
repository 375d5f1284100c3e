"""Exact search, vector codes and the filter audit against brute force."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from quoteworks.llm import exact_search, filter_audit, vector_codes

SCHEMA = "vec_id long, embedding array<double>, label int, id string, code string"  # the last two clash with internal names


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, None if i is None else i % 3, "mine", "old") for i, v in rows], SCHEMA)


def odd_vectors(seed, n, size=8):
    """Made-up vectors: clustered, many equal, some unusable, one far larger than the rest."""
    rnd = np.random.default_rng(seed)
    centres = rnd.normal(size=(5, size))
    rows = [(int(i) * 3, (centres[rnd.integers(5)] + rnd.normal(size=size) / 5).tolist()) for i in rnd.permutation(n)]
    rows += [(3 * n + i, centres[0].tolist()) for i in range(n)]
    bad = [None, [float("nan")] * size, [float("inf")] + [0.0] * (size - 1), [None] + [1.0] * (size - 1)]
    return [*rows, (7 * n, [900.0] * size), (7 * n + 1, [0.0] * size), *[(8 * n + i, v) for i, v in enumerate(bad)]]


def whole(rows):
    usable = [(i, v) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    return [i for i, _ in usable], np.floor(np.array([v for _, v in usable]) * 256).astype(np.int64)


@pytest.mark.parametrize("n", [1, 3, 150])
def test_largest_products(spark, monkeypatch, n):
    monkeypatch.setattr(exact_search, "CELLS", 500)
    rows = odd_vectors(n, n)
    table = vectors(spark, [*rows, rows[0]])
    got = exact_search.largest_products(table, table.where("vec_id % 2 = 0"), k=4).collect()
    ids, codes = whole(rows)
    expected = set()
    for i, v in zip(ids, codes, strict=True):
        if i % 2 == 0:
            best = sorted((-int(s), j) for s, j in zip(codes @ v, ids, strict=True) if j != i)[:4]
            expected |= {(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)}
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


def test_inner_products_are_exact_at_any_size():
    for largest in (3, 1 << 12, 1 << 25):
        a, b = np.random.default_rng(largest).integers(-largest, largest, (2, 30, 16))
        assert (exact_search.inner_products(a, b) == a @ b.T).all()


def test_cover_tree_holds_its_promises():
    points = np.random.default_rng(4).integers(0, 60, (700, 3))
    tree = vector_codes.CoverTree.build(points)
    assert sorted(tree.order) == list(range(700))
    placed = points[tree.order]
    for start, end, radius, child, children in tree.nodes:
        assert ((placed[start:end] - placed[start]) ** 2).sum(1).max() == radius
        if children:
            below = tree.nodes[child : child + children]
            assert below[0][0] == start and below[-1][1] == end and (below[1:, 0] == below[:-1, 1]).all()
            centres = placed[below[:, 0]]
            apart = ((centres[:, None] - centres) ** 2).sum(2)[~np.eye(children, dtype=bool)]
            assert 4 * apart.min() > radius


def lloyd(ids, codes, parts, entries, rounds):
    books, labels = [], []
    first = codes[np.argsort(ids, kind="stable")[:entries]]
    for part, book in zip(np.split(codes, parts, axis=1), np.split(first, parts, axis=1), strict=True):
        for r in range(rounds + 1):
            label = ((part[:, None] - book) ** 2).sum(2).argmin(1)
            if r < rounds:
                book = np.array([part[label == e].sum(0) // (label == e).sum() if (label == e).any() else book[e] for e in range(len(book))])
        books.append(book)
        labels.append(label)
    return np.array(books), np.array(labels).T


@pytest.mark.parametrize("n", [2, 300])
def test_compress_vectors(spark, monkeypatch, n):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 200)
    rows = odd_vectors(n, n)
    rows.append(rows[0])
    coded, codebooks = vector_codes.compress_vectors(vectors(spark, rows), parts=4, entries=16)
    ids, codes = whole(rows)
    books, labels = lloyd(np.array(ids), codes, 4, 16, 2)
    assert (codebooks == books).all()
    error = sum(((part - book[label]) ** 2).sum(1) for part, book, label in zip(np.split(codes, 4, axis=1), books, labels.T, strict=True))
    assert coded.columns == ["vec_id", "label", "id", "code", "error"]
    expected = Counter((i, i % 3, "mine", bytes(code.tolist()).hex(), int(e)) for i, code, e in zip(ids, labels, error, strict=True))
    assert Counter(tuple(r) for r in coded.collect()) == expected


def test_vectors_that_do_not_fit_are_errors(spark):
    with pytest.raises(Exception, match="too large"):
        vector_codes.compress_vectors(vectors(spark, [(1, [1e300] * 4)]), parts=2)
    with pytest.raises(Exception, match="one length"):
        vector_codes.compress_vectors(vectors(spark, [(1, [1.0] * 4), (2, [1.0] * 6)]).coalesce(1), parts=2)


def text_fails(text):
    words = [w for w in "".join(" " if c in " \t\n\x0b\f\r" else c for c in text).split(" ") if w]
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), "D": any(c in "#$%&*|" for c in text)}


def expected_audit(docs, labels):
    docs = [(i, t or "", part or "") for i, t, part in docs]
    fails = []
    for i, text, _ in docs:
        copy = i is not None and any(j is not None and j < i and other == text for j, other, _ in docs)
        fails.append({name for name, fail in (text_fails(text) | {"E": copy}).items() if fail})
    good = {i for i, q, _ in labels if q == 1 and i is not None}
    toxic = {i for i, _, t in labels if t == 1 and i is not None}
    out = {}
    for part in {p for _, _, p in docs}:
        of_part = [(i, f) for (i, _, p), f in zip(docs, fails, strict=True) if p == part]
        total = Counter()
        for order in permutations("ABCDE"):
            left = of_part
            for step, name in enumerate(order, 1):
                removed = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                total[name] += len(removed)
                out[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in f for _, f in of_part) - len(removed), sum(f == {name} for _, f in of_part),
                    sum(i in good for i in removed), sum(i in toxic for i in removed)]
        for key in [k for k in out if k[0] == part]:
            out[key].append(total[key[1][key[2] - 1]])
    return out


def test_filter_audit(spark):
    rnd = random.Random(6)
    docs = []
    for i in range(160):
        words = [f"w{rnd.randrange(rnd.choice([150, 2000]))}" for _ in range(rnd.choice([30, 120, 260]))]
        if rnd.random() < 0.3:
            words = [w.upper() * 2 for w in words]
        text = rnd.choice([" ", "\n", "  "]).join(words) + rnd.choice(["", "", " #"])
        docs.append((i, docs[rnd.randrange(i)][1] if i and rnd.random() < 0.3 else text, rnd.choice(["en", "de", None, ""])))
    docs += [(200, None, "en"), (201, "", "en"), (202, docs[0][1], "clean"), (None, docs[0][1], "de"), (None, None, None), (5, docs[5][1], docs[5][2])]
    labels = [(i, rnd.randrange(2), rnd.choice([0, 1, None])) for i in range(0, 220, 2)] + [(4, 1, 1), (None, 1, 1)]
    table = spark.createDataFrame([(*d, True) for d in docs], "doc_id long, text string, lang string, A boolean")
    got = filter_audit.audit_text_filters(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    rows = got.collect()
    expected = expected_audit(docs, labels)
    assert len(rows) == len(expected)
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in rows} == expected


def test_empty_tables(spark):
    empty = vectors(spark, [])
    assert exact_search.largest_products(empty, empty).count() == 0
    coded, codebooks = vector_codes.compress_vectors(empty)
    assert coded.count() == 0 and codebooks.size == 0
    docs, labels = (spark.createDataFrame([], s) for s in ("doc_id long, text string, lang string", "doc_id long, quality int, toxic int"))
    assert filter_audit.audit_text_filters(docs, labels).count() == 0
