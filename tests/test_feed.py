import os
import random

import pytest

from quoteworks.operators import feed
from quoteworks.sources import feed_store

# Made-up landed lines covering the dirt a feed can carry.
LINES = [
    ("feed/2020-01-02/a.tsv", 0, "exchange\tsymbol\tdate\topen\thigh\tlow\tclose\tvolume\tadj_close"),
    ("feed/2020-01-02/a.tsv", 1, "X\tAAA\t2020-01-02\t1.0\t2.0\t0.5\t1.5\t10\t1.4"),
    ("feed/2020-01-02/a.tsv", 2, ""),
    ("feed/2020-01-02/a.tsv", 3, "\r"),
    ("feed/2020-01-02/a.tsv", 4, "X\tAAA\t2020-01-02"),
    ("feed/2020-01-02/a.tsv", 5, "X\tBBB\t2020-01-02\tn/a\t2.0\t0.5\t1.5\t10\t1.4"),
    ("feed/2020-01-02/a.tsv", 6, "X\tBBB\t2019-12-02\t1.0\t2.0\t0.5\tNaN\t10\t1.4\r"),
    ("feed/2020-01-02/a.tsv", 7, "X\tCCC\t2020-01-02\t1.0\t2.0\t0.5\t1.5\t1.2E6\t1.4"),
    ("feed/2020-01-02/a.tsv", 8, "X\tCCC\t2020-01-02\t1.0\t2.0\t0.5\t1.5\t\t1.4"),
    ("feed/2020-01-02/a.tsv", 9, 'X\t"DDD"\t2020-01-02\t1e1\t2.0\t0.5\t1.5\t-3'),
    ("feed/2020-01-02/a.tsv", 10, "X\t ddd \t2020-01-02\t1.\t.5\t+0.5\t1.5\t7\t1.4\textra"),
    ("feed/2020-01-02/a.tsv", 11, "X\tEEE\t2020-01-02\t 1.0\t2.0\t0.5\t1.5\t7\t1.4"),
    ("feed/2020-01-02/a.tsv", 12, "X\tEEE\t2020-01-02\t1.0\t2.0\t0.5\t1.5\t99999999999999999999\t1.4"),
    ("feed/2020-01-02/a.tsv", 13, "X\tAAA\t2020-01-02\t1.0\t2.0\t0.5\t1.5\t10\t1.4\r\r"),
    ("feed/2020-01-03/b.tsv", 1, "X\tAAA\t2020-01-02\t1.0\t2.0\t0.5\t1.7\t11\t1.4"),
]


def norm(row):
    return tuple("NaN" if isinstance(v, float) and v != v else v for v in row)


def lines_df(spark, rows=LINES):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_reasons_and_acceptance(spark):
    rej = {r["line_no"]: r["reason"] for r in feed.rejected_lines(lines_df(spark)).collect()
           if r["file_name"].endswith("a.tsv")}
    assert rej == {0: "bad_number", 2: "blank", 3: "blank", 4: "too_few_fields", 5: "bad_number",
                   7: "bad_number", 8: "bad_number", 11: "bad_number", 12: "bad_number",
                   13: "bad_number"}
    acc = {r["line_no"]: r for r in feed.accepted_lines(lines_df(spark)).collect()
           if r["file_name"].endswith("a.tsv")}
    assert set(acc) == {1, 6, 9, 10}
    assert acc[6]["adj_close"] == 1.4 and acc[6]["close"] != acc[6]["close"]  # NaN close
    assert acc[9]["symbol"] == '"DDD"' and acc[9]["adj_close"] is None and acc[9]["volume"] == -3
    assert acc[10]["symbol"] == " ddd " and acc[10]["open"] == 1.0 and acc[10]["high"] == 0.5


def test_rejects_and_accepted_cover_every_line_once(spark):
    acc = {(r[0], r[1]) for r in feed.accepted_lines(lines_df(spark)).select("file_name", "line_no").collect()}
    rej = {(r[0], r[1]) for r in feed.rejected_lines(lines_df(spark)).select("file_name", "line_no").collect()}
    assert not acc & rej and acc | rej == {(f, n) for f, n, _ in LINES}


def test_lines_are_split_once(spark, capsys):
    for parsed in (feed.accepted_lines(lines_df(spark)), feed.rejected_lines(lines_df(spark))):
        parsed.explain()
        assert capsys.readouterr().out.count("split(") == 1


def test_upsert_in_batches_equals_one_merge_and_is_idempotent(spark, scratch):
    acc = feed.accepted_lines(lines_df(spark))
    whole = sorted(norm(r) for r in feed.current_quotes(acc).collect())
    table = os.path.join(scratch, "current")
    for name in ["feed/2020-01-02/a.tsv", "feed/2020-01-03/b.tsv", "feed/2020-01-03/b.tsv"]:
        feed_store.upsert_quotes(acc.where(acc.file_name == name), table)
    merged = sorted(norm(r) for r in feed_store.read_current(spark, table).select(
        *feed.current_quotes(acc).columns).collect())
    assert merged == whole
    winner = [r for r in merged if r[1] == "AAA"]
    assert len(winner) == 1 and winner[0][6] == 1.7  # the later file's correction wins


def test_ingest_rerun_adds_nothing(spark, scratch):
    target = os.path.join(scratch, "ingest")
    first = feed_store.ingest_lines(lines_df(spark, LINES[:-1]), target)
    assert feed_store.ingest_lines(lines_df(spark, LINES[:-1]), target) is None
    second = feed_store.ingest_lines(lines_df(spark), target)
    assert (first, second) == (1, 2)
    got = feed_store.read_ingested(spark, target).select("file_name", "line_no").collect()
    assert len(got) == len(set(got)) == 5
    assert feed_store.read_rejects(spark, target).count() == 10


def test_feed_quality_counts(spark):
    got = {r["arrival_day"]: tuple(r)[1:] for r in feed.feed_quality(lines_df(spark)).collect()}
    assert got == {"2020-01-02": (1, 14, 4, 10, 1), "2020-01-03": (1, 1, 1, 0, 1)}


def made_up_feed():
    """Five files in which quotes are sent again, corrected, and corrected back."""
    rnd = random.Random(3)
    rows = []
    for day in range(5):
        for n in range(40):
            close = rnd.choice(["1.5", "1.6", "NaN"])
            tail = rnd.choice(["\t1.4", ""])
            rows.append((f"feed/2020-01-0{day + 1}/a.tsv", n, f"X\tS{rnd.randrange(12)}\t2020-01-01\t1.0\t2.0\t0.5\t{close}\t10{tail}"))
    return rows


def expected_versions(rows):
    versions = {}
    for name in sorted({f for f, _, _ in rows}):
        last = {line.split("\t")[1]: line for f, _, line in sorted(rows) if f == name}
        for symbol, line in last.items():
            held = versions.setdefault(symbol, [])
            if not held or held[-1][0] != line:
                if held:
                    held[-1][2] = name
                held.append([line, name, None])
    return {(s, n): tuple(v) for s, held in versions.items() for n, v in enumerate(held, 1)}


def as_versions(df):
    out = {}
    for r in df.collect():
        line = f"X\t{r.symbol}\t2020-01-01\t1.0\t2.0\t0.5\t{'NaN' if r.close != r.close else r.close}\t10" + ("" if r.adj_close is None else "\t1.4")
        assert (r.symbol, r.version) not in out
        out[r.symbol, r.version] = (line, r.valid_from, r.valid_to)
    return out


@pytest.mark.parametrize("batch", [1, 2, 5])
def test_version_history_in_batches(spark, scratch, batch):
    rows = made_up_feed()
    files = sorted({f for f, _, _ in rows})
    target = os.path.join(scratch, "history")
    for i in range(0, len(files), batch):
        feed_store.load_versions(lines_df(spark, [r for r in rows if r[0] in files[: i + batch]]), target)
    assert feed_store.load_versions(lines_df(spark, rows), target) is None
    versions = feed_store.read_versions(spark, target)
    assert as_versions(versions) == expected_versions(rows)
    known = feed_store.quotes_known_after(versions, files[2])
    upserted = feed.current_quotes(feed.accepted_lines(lines_df(spark, [r for r in rows if r[0] <= files[2]])))
    assert sorted(norm(r) for r in known.collect()) == sorted(norm(r) for r in upserted.select(*known.columns).collect())


def test_version_history_refuses_files_out_of_order(spark, scratch):
    rows = made_up_feed()
    target = os.path.join(scratch, "history")
    feed_store.load_versions(lines_df(spark, [r for r in rows if "03/" in r[0]]), target)
    with pytest.raises(ValueError, match="already part"):
        feed_store.load_versions(lines_df(spark, rows), target)
