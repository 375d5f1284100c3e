"""Encoding, chat formatting, quality counts, URL rules, mixing, search and toxicity."""

import math
import os
import random
import re
from collections import Counter
from pydoc_data.topics import topics

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quoteworks.llm import bpe, chat, fertility, mixing, toxicity, url_rules, vector_search


@pytest.fixture(scope="module")
def byte_bpe():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# made-up texts with special tokens, odd spaces, letters of many scripts and a very long word
ODD_TEXTS = ["", " ", "a<|endoftext|>b", "x" * 5000, "ab" * 3000 + " \n\n z", "日本 한국 ՘ab՘ \U0001F600 é́", "\x1c \x85  ", "don't 'S ½²"]


def test_bpe_equals_the_library(spark, byte_bpe):
    rnd = random.Random(1)
    texts = ODD_TEXTS + ["".join(chr(rnd.choice([rnd.randrange(32, 127), rnd.randrange(0x20, 0x3000), rnd.randrange(0xE000, 0x1FFFF)]))
                                 for _ in range(60)) for _ in range(400)]
    library = Tokenizer.from_file(byte_bpe)
    rows = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    found = bpe.encode_texts(rows, byte_bpe, decoded="decoded")
    for r in bpe.decode_texts(found, byte_bpe, text="again").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids
        assert r.decoded == r.again == (r.text or "") == library.decode(ids, skip_special_tokens=False)


def test_chats_round_trip(spark, byte_bpe):
    rnd = random.Random(3)
    bits = [chat.START, chat.BODY, chat.END, "<|endoftext|>", "<", "|", ">", "<|", chat.ESCAPE, "0", "1", " ", "\n", "é", "日", "word "]
    rows = [(c, t, rnd.choice(["user", "assistant", "assistant", chat.ESCAPE + "<|end|>"]), "".join(rnd.choice(bits) for _ in range(rnd.randrange(12))))
            for c in range(150) for t in range(rnd.randrange(1, 5))]
    rows += [(900, 0, None, None), (900, 1, "assistant", None), (None, 1, "assistant", "same"), (None, 1, "assistant", "same")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = {}
    for c, _, role, text in rows:
        want.setdefault(c, []).append((role or "", text or ""))
    for r in chat.read_chats(chat.format_chats(turns, byte_bpe), byte_bpe).collect():
        assert list(zip(r.roles, r.texts, strict=True)) == want[r.conv_id]
        assert r.trained_text == "".join(t for role, t in want[r.conv_id] if role == "assistant")


def test_quality_counts_and_verdicts(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rnd = random.Random(4)
    texts = ["".join(rnd.choice(["a", "b c", " ", "\n", "\r\n", "é", "\x85", "##|", "word"]) + rnd.choice(["", " "]) for _ in range(rnd.randrange(120))) for _ in range(300)]
    found = fertility.measure(pa.array(texts), vocabulary)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert [found[c][i] for c in fertility.COUNTS] == [
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)]
    rows = spark.createDataFrame([(1, None, "en", "x"), (2, "too short", None, "x")], "doc_id long, text string, lang string, kept string")
    assert [(r.doc_id, r.n_words, r.base_failed, r.kept) for r in fertility.judge_quality(rows, vocabulary).orderBy("doc_id").collect()] == [(1, 0, True, False), (2, 2, True, False)]


def test_quality_bands_follow_the_documents(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    prose = sorted({x for t in topics.values() for x in t.split("\n\n") if re.match("[A-Z][a-z]", x) and len(x.split()) >= 60})
    assert len(prose) > 80
    rnd = random.Random(8)
    made_up = ["".join(rnd.choice("bdfgklmnprstvz") + rnd.choice("aeiou") for _ in range(3)) for _ in range(400)]
    often = [1 / (i + 1) for i in range(400)]  # as in any language, few words are most of the text
    other = [" ".join(rnd.choices(made_up, often, k=rnd.randrange(20, 120))) for _ in range(1500)]
    # made-up junk
    junk = ["".join(rnd.choice("#*$%&|<>{}[]~^0123456789") + rnd.choice(["", " "]) for _ in range(300)) for _ in range(10)]
    for around in ([], other):  # ordinary prose alone, and among much more invented text
        rows = [("prose", "en", x) for x in prose] + [("junk", "en", x) for x in junk] + [("other", "en", x) for x in around]
        judged = fertility.judge_quality(spark.createDataFrame(rows, "kind string, lang string, text string"), vocabulary)
        share = dict(judged.where("not base_failed").selectExpr("kind", "int(kept) as kept").groupBy("kind").avg("kept").collect())
        assert share["prose"] > 0.95
        assert share["junk"] == 0
        assert share.get("other", 1) > 0.97


def test_quality_of_rare_languages(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    prose = sorted({x for t in topics.values() for x in t.split("\n\n") if re.match("[A-Z][a-z]", x) and len(x.split()) >= 20})
    finnish = ("Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto, "
               "ja heidän on toimittava toisiaan kohtaan veljeyden hengessä.")
    rnd = random.Random(9)
    # made-up junk: symbols, and a short text of characters that no vocabulary has
    symbols = " ".join("".join(rnd.choice("#*$%&|<>{}[]~^0123456789") for _ in range(4)) for _ in range(60))
    unknown = " ".join(chr(0x13000 + rnd.randrange(900)) for _ in range(12))
    rows = [("prose", "en", x) for x in prose] + [(k, lang, x) for lang in ("fi", None) for k, x in (("good", finnish), ("junk", symbols), ("junk", unknown))]
    judged = fertility.judge_quality(spark.createDataFrame(rows, "kind string, lang string, text string"), vocabulary)
    rare = judged.where("kind <> 'prose'").collect()
    assert not any(r.base_failed for r in rare)
    assert [r.kept for r in rare] == [r.kind == "good" for r in rare]


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x", "allow"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    urls = {None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://B.A.org/xy?q#f": ("b.a.org", "/xy", "a.org/x", "block"),
            "http://a.org": ("a.org", "", None, "allow"), "x://y://a.org/": ("y:", "//a.org/", None, "allow"),
            "http://ba.org/x": ("ba.org", "/x", "org/", "allow"), "http://É.ORG/É": ("É.org", "/É", "org/", "allow")}
    pages = spark.createDataFrame([(u, "kept") for u in [*urls, None]], "url string, page string")
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == len(urls) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == urls
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == len(urls) + 1


def test_mixing_follows_the_rates(spark):
    rows = [(i, f"text {i}", "big" if i % 3 else None) for i in range(6000)] + [(9000, "one", "rare")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    rates = spark.createDataFrame([("big", 0.5), (None, 2.5), ("rare", 900.0)], "source string, rate double")
    got = mixing.mix_sources(docs, rates, copy="copy").toPandas()
    times = Counter(got.doc_id)
    for source, rate in ((lambda i: i % 3, 0.5), (lambda i: i % 3 == 0, 2.5)):
        drawn = Counter(times[i] for i in range(6000) if source(i))
        n = sum(drawn.values())
        for k in range(6):  # within five standard deviations of the Poisson distribution
            p = math.exp(-rate) * rate**k / math.factorial(k)
            assert abs(drawn[k] - n * p) < 5 * math.sqrt(n * p)
    assert 750 < times[9000] < 1050
    assert mixing.source_rates(docs).count() == 3
    assert mixing.mix_sources(docs.limit(0), mixing.source_rates(docs.limit(0))).count() == 0


def test_vector_search_finds_the_nearest(spark):
    rnd = np.random.default_rng(2)
    centres = rnd.normal(size=(12, 16))
    vectors = [(i, (centres[i % 12] + 0.5 * rnd.normal(size=16)).tolist()) for i in range(3000)]
    vectors += [(i, vectors[0][1]) for i in range(3000, 3500)] + [(4000, None), (4001, [0.0] * 16), (4002, [float("nan")] * 16), (None, vectors[1][1])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(df, df.where("vec_id % 50 = 0"), settings=vector_search.Settings(list_rows=60, piece_rows=100)).toPandas()
    usable = vectors[:3500]
    unit = np.array([v for _, v in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3500, 50):
        score = (unit @ unit[q]).round(12)
        best = [i for i in np.lexsort((np.arange(3500), -score)) if i != q][:5]
        mine = got[got.query_id == q].sort_values("rank")
        assert mine["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(mine.score, unit[mine.vec_id] @ unit[q], atol=1e-12)
        hits += len(set(mine.vec_id) & set(best))
    assert hits / (5 * 70) >= 0.9
    few = df.where("vec_id < 3")
    assert vector_search.nearest_vectors(few, few).count() == 6
    assert vector_search.nearest_vectors(df.limit(0), df.limit(0)).count() == 0


def test_toxicity_chain_on_held_out_texts(spark):
    rnd = random.Random(6)

    def row(i):
        """Invented text; two made-up words mark the categories."""
        rude, threat = i % 4 == 0, i % 8 == 0
        words = [f"w{rnd.choice('abcdefghij')}{rnd.choice('klmnop')}" for _ in range(30)]
        words += ["grumbo"] * rude + ["zarnak"] * threat
        rnd.shuffle(words)
        return i, " ".join(words), int(rude), int(threat)

    rows = spark.createDataFrame([row(i) for i in range(600)], "doc_id long, text string, rude int, threat int")
    chain = toxicity.fit_chain(rows.where("doc_id < 400"), ["rude", "threat"])
    got = chain.score(rows.where("doc_id >= 400")).toPandas()
    assert ((got.p_rude > 0.5) == (got.rude == 1)).mean() > 0.97
    assert ((got.p_threat > 0.5) == (got.threat == 1)).mean() > 0.97
    assert chain.score(spark.createDataFrame([(1, None)], "doc_id long, text string")).first().p_rude < 0.5
    assert toxicity.fit_chain(rows.limit(0), ["rude"]).score(rows).agg({"p_rude": "max"}).first()[0] == 0.0


def test_ties_of_neighbours_go_to_the_smaller_id(spark):
    # powers of two keep the cosines of parallel vectors exactly equal
    direction = [0.3, -0.5, 0.7, 0.1]
    rows = [(i, [x * 2.0 ** (i * 7 % 40 - 20) for x in direction]) for i in range(60)] + [(100 + i, [1.0, 0.0, 0.0, i / 9]) for i in range(50)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(table, table.where("vec_id = 40 or vec_id = 2")).collect()
    found = {}
    for r in sorted(got):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {2: [0, 1, 3, 4, 5], 40: [0, 1, 2, 3, 4]}


def test_columns_named_like_internal_ones_stay(spark, byte_bpe):
    names = ["_text", "text_", "_lang", "_size", "_script", "doc", "_lang_typical"]
    rows = spark.createDataFrame([(1, "some words here", "en", *names)], ["doc_id", "text", "lang", *names])
    judged = fertility.judge_quality(rows, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).first()
    encoded = bpe.encode_texts(rows, byte_bpe, decoded="decoded").first()
    for found in (judged, encoded):
        assert [found[n] for n in names] == names and found.text == "some words here"
    assert (judged.n_words, encoded.decoded) == (3, "some words here")
