"""Hand-computed cases of the monthly restatements and the market index."""

import pytest

from quoteworks.operators.feed import monthly_restatements
from quoteworks.operators.performance import market_index_levels
from quoteworks.schemas import FEED_LINE_SCHEMA
from helpers import quotes_df


def sent(day, line_no, date, close, volume, symbol="AB"):
    """An invented feed line."""
    return f"feed/{day}/a.tsv", line_no, f"X\t{symbol}\t{date}\t1\t1\t1\t{close}\t{volume}\t1"


def test_monthly_restatements(spark):
    lines = [
        sent("2020-01-30", 1, "2020-01-02", 10, 5), sent("2020-01-30", 2, "2020-01-03", "NaN", 7), sent("2020-01-31", 1, "2020-01-02", 11, 5),
        sent("2020-02-01", 1, "2020-01-02", 12, 5), sent("2020-02-01", 2, "2020-01-03", "NaN", 7), sent("2020-02-01", 3, "2020-01-06", 2, 1),
        sent("2020-03-01", 1, "2020-02-28", 3, 4), sent("2020-03-01", 2, "2020-02-30", 3, 4), sent("2020-02-29", 1, "2020-02-28", 3, 4, "C"),
        ("feed/2020-02-29/a.tsv", 9, "")]
    rows = monthly_restatements(spark.createDataFrame(lines, FEED_LINE_SCHEMA)).collect()
    assert sorted(map(tuple, rows)) == [
        ("AB", "2020-01", 2, 12, 55.0, 3, 13, 62.0, 2), ("AB", "2020-02", 0, 0, 0.0, 1, 4, 12.0, 1), ("C", "2020-02", 1, 4, 12.0, 1, 4, 12.0, 0)]


def close(symbol, date, value):
    return ("X", symbol, date, 1.0, 1.0, 1.0, value, 1, 1.0)


INDEX_QUOTES = [
    close("A", "2020-01-02", 5.0), close("A", "2020-03-31", 10.0), close("B", "2020-02-03", 4.0), close("A", "2020-04-01", 15.0), close("C", "2020-04-02", 9.0),
    close("B", "2020-04-03", 2.0), close("A", "2020-04-03", 20.0), close("C", "2020-07-01", 18.0), close("D", "2021-01-04", 1.0), close("D", "2021-04-01", 3.0)]


def test_market_index(spark):
    rows = market_index_levels(quotes_df(spark, INDEX_QUOTES + [close("A", "2020-02-30", 1.0), close("A", "2020-04-02", float("inf")), close("B", "2020-04-01", 0.0)] + INDEX_QUOTES[:3]))
    got = {r.date: (r.constituents, r.level) for r in rows.collect()}
    want = {"2020-01-02": (0, 100), "2020-02-03": (0, 100), "2020-03-31": (0, 100), "2020-04-01": (2, 125), "2020-04-02": (2, 125), "2020-04-03": (2, 125),
            "2020-07-01": (3, 125 * 4 / 3), "2021-01-04": (0, 125 * 4 / 3), "2021-04-01": (1, 500)}
    assert {d: n for d, (n, _) in got.items()} == {d: n for d, (n, _) in want.items()}
    assert [got[d][1] for d in want] == pytest.approx([level for _, level in want.values()])


def test_market_index_ignores_the_unit_of_a_price(spark):
    scaled = [(*q[:6], q[6] * 1000, *q[7:]) if q[1] == "A" else q for q in INDEX_QUOTES]
    one, other = ([r.level for r in market_index_levels(quotes_df(spark, q)).orderBy("date").collect()] for q in (INDEX_QUOTES, scaled))
    assert one == pytest.approx(other)
    assert market_index_levels(quotes_df(spark, [])).count() == 0
