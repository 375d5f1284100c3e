import pytest
from pyspark.errors import ArithmeticException, PySparkException
from pyspark.sql import functions as F

from quoteworks.operators import market
from quoteworks.plans.market_jobs import advance_decline_counts

from helpers import quotes_df


def as_map(df, key="symbol"):
    return {r[key]: tuple(r[1:]) for r in df.collect()}


def test_total_volume_golden(spark):
    got = as_map(market.total_volume(quotes_df(spark)))
    assert got == {"AAA": (1000,), "BBB": (1000,), "CCC": (4000000000,), "aaa": (90,)}


@pytest.mark.parametrize(
    "column,expected",
    [
        ("open", {"AAA": (10.0, 11.25), "BBB": (20.0, 20.0), "CCC": (4.5, 5.0), "aaa": (1.0, 1.0)}),
        ("HIGH", {"AAA": (10.75, 11.75), "BBB": (22.0, 22.0), "CCC": (5.5, 6.0), "aaa": (2.0, 2.0)}),
        ("low", {"AAA": (9.5, 10.25), "BBB": (19.0, 19.0), "CCC": (4.0, 4.25), "aaa": (0.5, 0.5)}),
        ("Close", {"AAA": (10.5, 11.0), "BBB": (21.0, 21.0), "CCC": (4.5, 5.75), "aaa": (1.5, 1.5)}),
        ("adj_close", {"AAA": (10.4, 10.9), "BBB": (20.5, 20.5), "CCC": (4.4, 5.7), "aaa": (1.5, 1.5)}),
    ],
)
def test_price_ranges_golden(spark, column, expected):
    assert as_map(market.price_range(quotes_df(spark), column)) == expected


@pytest.mark.parametrize("bad", ["volume", "symbol", "opening", ""])
def test_unknown_price_column_refused(spark, bad):
    with pytest.raises(ValueError):
        market.price_range(quotes_df(spark), bad)


def test_advance_decline_golden_flat_day_is_decline(spark):
    got = {r["date"]: (r["advances"], r["declines"], r["report"])
           for r in advance_decline_counts(quotes_df(spark)).collect()}
    assert got == {
        "2020-01-02": (2, 1, "inc: 2   dec: 1"),
        "2020-01-03": (2, 1, "inc: 2   dec: 1"),
        "2020-01-06": (0, 1, "inc: 0   dec: 1"),
    }


def test_nan_and_sentinel_free_ranges(spark):
    nan = float("nan")
    rows = [
        ("X", "A", "d", 1.0, 1.0, 1.0, 1.0, 1, 1.0),
        ("X", "A", "d", nan, nan, nan, nan, 1, nan),
        ("X", "B", "d", nan, nan, nan, nan, 1, nan),
        ("X", "C", "d", 2e8, 2e8, 2e8, 2e8, 1, 2e8),
    ]
    got = as_map(market.range_report(market.open_range(quotes_df(spark, rows))))
    assert got["A"] == (1.0, 1.0, "min: 1.0   max: 1.0")
    assert got["B"] == (None, None, None)
    assert got["C"] == (2e8, 2e8, "min: 2.0E8   max: 2.0E8")


def test_direction_nan_null_and_flat(spark):
    nan = float("nan")
    opens_closes = [(1.0, 2.0), (1.0, 1.0), (1.0, nan), (nan, 1.0), (None, 1.0), (1.0, None)]
    rows = [("X", "A", "d", o, 0.0, 0.0, c, 1, 0.0) for o, c in opens_closes]
    got = [r["direction"] for r in market.price_direction(quotes_df(spark, rows)).collect()]
    assert got == [1, -1, -1, -1, None, None]


def test_volume_overflow_raises(spark):
    rows = [("X", "A", "d", 1.0, 1.0, 1.0, 1.0, 2**63 - 1, 1.0),
            ("X", "A", "d", 1.0, 1.0, 1.0, 1.0, 1, 1.0)]
    with pytest.raises((ArithmeticException, PySparkException)):
        market.total_volume(quotes_df(spark, rows).repartition(1)).collect()


def test_volume_overflow_raises_without_ansi(spark):
    rows = [("X", "A", "d", 1.0, 1.0, 1.0, 1.0, 2**63 - 1, 1.0),
            ("X", "A", "d", 1.0, 1.0, 1.0, 1.0, 1, 1.0)]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            market.total_volume(quotes_df(spark, rows).repartition(2)).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_null_symbol_is_its_own_group(spark):
    rows = [("X", None, "d", 1.0, 1.0, 1.0, 1.0, 5, 1.0),
            ("X", None, "d", 1.0, 1.0, 1.0, 1.0, None, 1.0),
            ("X", "", "d", 1.0, 1.0, 1.0, 1.0, 7, 1.0),
            ("X", "Z", "d", 1.0, 1.0, 1.0, 1.0, None, 1.0)]
    got = as_map(market.total_volume(quotes_df(spark, rows)))
    assert got == {None: (5,), "": (7,), "Z": (None,)}


def test_ranges_match_all_price_ranges(spark):
    q = quotes_df(spark)
    a = as_map(market.all_price_ranges(q))
    o = as_map(market.open_range(q))
    assert {k: v[:2] for k, v in a.items()} == o


def test_aggregates_plan_partially_without_python(spark):
    plan = market.total_volume(quotes_df(spark))._jdf.queryExecution().executedPlan().toString()
    assert "partial_try_sum" in plan or "partial_sum" in plan
    assert "Python" not in plan and "BatchEvalPython" not in plan


def test_result_independent_of_partitions(spark):
    q = quotes_df(spark)
    one = sorted(market.advance_decline(q.repartition(1)).collect())
    many = sorted(market.advance_decline(q.repartition(5)).collect())
    assert one == many


def test_report_double_text(spark):
    from quoteworks.functions.text import double_text

    df = spark.createDataFrame([(32.0,), (1.0e7,), (1.0e-4,), (0.001,), (9999999.0,)], "x double")
    got = [r[0] for r in df.select(double_text(F.col("x"))).collect()]
    assert got == ["32.0", "1.0E7", "1.0E-4", "0.001", "9999999.0"]


def test_named_sorts_and_reports(spark):
    q = quotes_df(spark)
    totals = market.total_volume(q)
    assert [r["symbol"] for r in market.sort_by_key(totals, "symbol").collect()] == ["AAA", "BBB", "CCC", "aaa"]
    assert [r["symbol"] for r in market.sort_by_volume(totals).collect()] == ["aaa", "AAA", "BBB", "CCC"]
    rep = {r["symbol"]: r["report"] for r in market.range_report(market.open_range(q)).collect()}
    assert rep["AAA"] == "min: 10.0   max: 11.25"
    ad = {r["date"]: r["report"] for r in market.advance_decline_report(market.advance_decline(q)).collect()}
    assert ad["2020-01-06"] == "inc: 0   dec: 1"
