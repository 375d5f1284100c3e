"""The whole corpus pipeline over a small table with odd rows."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _text string"


@pytest.fixture()
def run(spark, scratch):
    def over(rows):
        spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(scratch, "documents.parquet"))
        docs, kept = spark.read.parquet(os.path.join(scratch, "documents.parquet")), {}
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.stored(stage(spark, docs, scratch), "stage")
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "_text"]
            kept[name] = {r.doc_id: r.text for r in docs.collect()}
        return kept, corpus_pipeline.run(spark, scratch)

    return over


def test_pipeline(run):
    rnd = random.Random(3)

    def prose(n):
        return " ".join("".join(rnd.choice("aeioutnsr") for _ in range(rnd.randrange(2, 8))) for _ in range(n))

    # made-up documents: clean ones, one passage in two of them, near copies, repeated rows, junk
    passage = prose(60)
    texts = {i: prose(80) for i in range(30)}
    texts[30], texts[31] = f"{prose(40)}\n{passage}", f"{prose(40)}\n{passage}\n{prose(20)}"
    texts[32], texts[33], texts[34] = texts[3] + " end", passage, "word " * 50
    rows = [(i, t, "en" if i % 2 else None, ["web", "books", None][i % 3], len(t), "mine") for i, t in texts.items()]
    rows += [(50, None, None, None, None, None), (51, "", "en", "web", 0, None), (52, " \n\t", "en", "web", 3, None), (None, prose(80), "en", "web", None, None), rows[5]]
    kept, tokens = run(rows)
    assert kept["quality rules"].keys() == {*range(34), None}
    lines = kept["line dedup"]
    assert lines[30] == texts[30] and passage not in lines[31] and lines[31].count("\n") == 1
    assert 33 not in lines  # every line of it was seen before
    assert kept["near duplicates"].keys() == {*range(32), None}
    assert kept["source mixing"].keys() <= kept["near duplicates"].keys()
    found = {r.doc_id: r for r in tokens.collect()}
    assert found.keys() == kept["source mixing"].keys()
    assert all(r.n_tokens == len(r.token_ids) > 0 for r in found.values())


def test_pipeline_over_an_empty_table(run):
    kept, tokens = run([])
    assert not any(kept.values()) and tokens.count() == 0
