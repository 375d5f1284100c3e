import os

import pytest
from pyspark.errors import PySparkException

from quoteworks.operators import market
from quoteworks.plans.market_jobs import rank_volume_totals
from quoteworks.plans.text_reports import run_stock_jobs
from quoteworks.sources.quote_text import read_quotes, read_volume_totals, write_quotes
from quoteworks.sources.reports import write_report

from helpers import SAMPLE_QUOTES, quotes_df, read_folder_lines, tsv


def quote_lines(rows):
    return ["\t".join(str(v) for v in r) + "\n" for r in rows]


def totals(spark, path):
    return {r["symbol"]: r["total_volume"] for r in market.total_volume(read_quotes(spark, path)).collect()}


def test_text_in_exact_text_out_and_chained_ranking(spark, scratch):
    src = tsv(os.path.join(scratch, "in"), quote_lines(SAMPLE_QUOTES))
    out = os.path.join(scratch, "totals")
    write_report(market.total_volume(read_quotes(spark, src)), out, "symbol", "total_volume")
    assert read_folder_lines(out) == ["AAA\t1000", "BBB\t1000", "CCC\t4000000000", "aaa\t90"]
    ranked = rank_volume_totals(read_volume_totals(spark, out)).orderBy("rank").collect()
    assert [(r["rank"], r["symbol"], r["total_volume"]) for r in ranked] == [
        (1, "aaa", 90), (2, "AAA", 1000), (3, "BBB", 1000), (4, "CCC", 4000000000)]


def test_existing_report_folder_is_refused(spark, scratch):
    src = tsv(os.path.join(scratch, "in"), quote_lines(SAMPLE_QUOTES))
    out = os.path.join(scratch, "out")
    df = market.total_volume(read_quotes(spark, src))
    write_report(df, out, "symbol", "total_volume")
    with pytest.raises(PySparkException):
        write_report(df, out, "symbol", "total_volume")
    write_report(df, out, "symbol", "total_volume", mode="overwrite")


# Made-up quote lines, well formed and malformed, for the parsing tests.
GOOD = "X\tAAA\t2020-01-02\t1.0\t2.0\t0.5\t1.5\t10\t1.4\n"


@pytest.mark.parametrize(
    "bad",
    ["\n", "exchange\tsymbol\tdate\topen\thigh\tlow\tclose\tvolume\tadj_close\n",
     "X\tAAA\t2020-01-02\n", "X\tAAA\t2020-01-02\t1.0\t2.0\t0.5\t1.5\t\t1.4\n"],
    ids=["blank", "header", "three-fields", "empty-volume"],
)
def test_malformed_lines_fail_the_volume_job(spark, scratch, bad):
    src = tsv(os.path.join(scratch, "in"), [GOOD, bad])
    with pytest.raises(Exception):
        totals(spark, src)


def test_tolerated_lines(spark, scratch):
    lines = [
        GOOD,
        "X\tBBB\t2020-01-02\t1.0\t2.0\t0.5\t1.5\t20\n",  # eight fields
        "X\tCCC\t2020-01-02\t1.0\t2.0\t0.5\t1.5\t30\t1.4\textra\n",  # a tenth field
        "X\tDDD\t2020-01-02\tjunk\t2.0\t0.5\t1.5\t40\t1.4\n",  # junk in an unused field
        "X\t\t2020-01-02\t1.0\t2.0\t0.5\t1.5\t50\t1.4\n",  # empty symbol
        'X\t"A"\t2020-01-02\t1.0\t2.0\t0.5\t1.5\t60\t1.4\r\n',  # quoted symbol, CRLF
    ]
    src = tsv(os.path.join(scratch, "in"), lines)
    assert totals(spark, src) == {"AAA": 10, "BBB": 20, "CCC": 30, "DDD": 40, "": 50, '"A"': 60}
    adj = {r["symbol"]: r["adj_close"] for r in read_quotes(spark, src).select("symbol", "adj_close").collect()}
    assert adj["BBB"] is None and adj["CCC"] == 1.4


def test_stock_jobs_from_text_to_reports(spark, scratch):
    src, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    odd = [("X", None, "2020-01-03", None, 1.0, 1.0, 3.0, None, None), ("X", "T\tB", None, 1.0, 1.0, 1.0, 2.0, 5, 1e7)]
    write_quotes(quotes_df(spark, SAMPLE_QUOTES + odd), src)
    lines = run_stock_jobs(spark, src, out, "ADJ_close").orderBy("job", "line_no").collect()
    got = {}
    for job, number, key, value in lines:
        got.setdefault(job, []).append((key, value))
        assert number == len(got[job])
    assert got["volume"] == [("", "0"), ("AAA", "1000"), ("BBB", "1000"), ("CCC", "4000000000"), ("T B", "5"), ("aaa", "90")]
    assert got["volume_ranking"] == [("", "0"), ("T B", "5"), ("aaa", "90"), ("AAA", "1000"), ("BBB", "1000"), ("CCC", "4000000000")]
    assert got["open_range"][:2] == [("", ""), ("AAA", "min: 10.0   max: 11.25")]
    assert got["price_range"][4] == ("T B", "min: 1.0E7   max: 1.0E7")
    assert got["advance_decline"] == [
        ("", "inc: 1   dec: 0"), ("2020-01-02", "inc: 2   dec: 1"), ("2020-01-03", "inc: 2   dec: 2"), ("2020-01-06", "inc: 0   dec: 1")]
    assert read_folder_lines(os.path.join(out, "volume_ranking")) == [f"{k}\t{v}" for k, v in got["volume_ranking"]]


def test_stock_jobs_refuse_what_they_cannot_use(spark, scratch):
    with pytest.raises(ValueError, match="volume"):  # before the missing input is noticed
        run_stock_jobs(spark, os.path.join(scratch, "none"), os.path.join(scratch, "out"), "volume")
    for i, bad in enumerate(["\n", "X\tAAA\t2020-01-02\t1.0\t2.0\t0.5\t1.5\t10\n", "X\tAAA\t2020-01-02\tn/a\t2.0\t0.5\t1.5\t10\t1\n"]):
        src = tsv(os.path.join(scratch, f"in{i}"), [GOOD, bad])
        with pytest.raises(Exception, match="quote line without a valid"):
            run_stock_jobs(spark, src, os.path.join(scratch, f"out{i}"))


def test_bad_numbers_fail_without_ansi_mode_too(spark, scratch):
    src = tsv(os.path.join(scratch, "in"), [GOOD, "X\tAAA\t2020-01-02\t1.0\t2.0\t0.5\t1.5\tten\t1\n"])
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="valid volume"):
            totals(spark, src)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
