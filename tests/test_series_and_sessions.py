import datetime as dt
import random

from pyspark.sql import functions as F

from quoteworks.operators import performance
from quoteworks.operators import ratings as rt
from quoteworks.operators import series
from quoteworks.session import cut_lineage, stored

from helpers import quotes_df


def _series_rows():
    # made-up quotes with repeats, a zero close, a slash date and a NaN close
    nan = float("nan")
    return [
        ("X", "A", "2020-01-06", 1.0, 1.0, 1.0, 10.0, 1, 1.0),
        ("X", "A", "2020-01-06", 1.0, 1.0, 1.0, 10.0, 1, 1.0),  # exact repeat counts once
        ("Y", "A", "2020-01-06", 1.0, 1.0, 1.0, 12.0, 1, 1.0),
        ("X", "A", "2020-01-08", 1.0, 1.0, 1.0, 0.0, 1, 1.0),
        ("X", "A", "2020-01-09", 1.0, 1.0, 1.0, 5.0, 1, 1.0),
        ("X", "A", "2020/01/10", 1.0, 1.0, 1.0, 7.0, 1, 1.0),  # not in yyyy-MM-dd form
        ("X", "A", "2020-01-13", 1.0, 1.0, 1.0, nan, 1, 1.0),  # no usable close
        ("X", None, "2020-01-06", 1.0, 1.0, 1.0, 7.0, 1, 1.0),
    ]


def test_daily_returns_with_repeats_zero_and_gaps(spark):
    got = series.daily_returns(quotes_df(spark, _series_rows())).orderBy("date").collect()
    assert [(r["date"], r["close"], r["prev_close"], r["daily_return"]) for r in got] == [
        ("2020-01-06", 11.0, None, None),
        ("2020-01-08", 0.0, 11.0, -1.0),
        ("2020-01-09", 5.0, 0.0, None),
    ]


def test_missing_weekdays_brute_force(spark):
    rows = [("X", "A", d, 1.0, 1.0, 1.0, 1.0, 1, 1.0)
            for d in ["2020-01-03", "2020-01-04", "2020-01-08", "2020-02-30", "2020-01-21"]]
    got = series.missing_trading_days(quotes_df(spark, rows)).first()
    first, last = dt.date(2020, 1, 3), dt.date(2020, 1, 21)
    present = {dt.date(2020, 1, 3), dt.date(2020, 1, 4), dt.date(2020, 1, 8), dt.date(2020, 1, 21)}
    days = [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    expected = sum(1 for d in days if d.weekday() < 5 and d not in present)
    assert (got["first_date"], got["last_date"], got["present"], got["missing"]) == (
        "2020-01-03", "2020-01-21", 4, expected)


def test_moving_average_window(spark):
    rows = [("X", "A", f"2020-01-{d:02d}", 1.0, 1.0, 1.0, float(d), 1, 1.0) for d in range(1, 26)]
    got = series.moving_average_close(quotes_df(spark, rows), 20).orderBy("date").collect()
    assert got[0]["window_size"] == 1 and got[0]["ma20"] == 1.0
    assert got[-1]["window_size"] == 20 and got[-1]["ma20"] == sum(range(6, 26)) / 20


def _sessions_brute(rows, gap):
    out = {}
    by_user = {}
    for user, item, ts in rows:
        if ts is not None:
            by_user.setdefault(user, []).append((ts, item))
    for user, evs in by_user.items():
        evs.sort()
        cur = None
        for ts, item in evs:
            if cur is None or ts - cur["end"] > gap:
                cur = {"start": ts, "end": ts, "n": 0, "items": set()}
                out[(user, ts)] = cur
            cur["end"] = ts
            cur["n"] += 1
            cur["items"].add(item)
    return {k: (v["end"], v["n"], len(v["items"])) for k, v in out.items()}


def test_sessions_match_brute_force_across_buckets(spark):
    rnd = random.Random(4)
    rows = []
    for _ in range(1500):
        user = 1 if rnd.random() < 0.4 else rnd.randint(2, 30)
        rows.append((user, rnd.randint(1, 20), None if rnd.random() < 0.02 else rnd.randint(0, 200000)))
    rows += [(99, 1, 1000), (99, 2, 2800), (99, 3, 4601), (99, 3, 4601)]  # gap exactly 1800, then 1801
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, ts bigint")
    s = rt.sessionize(df, gap=1800, bucket=5000)
    got = {
        (r["user_id"], r["session_start"]): (r["session_end"], r["ratings"], r["items"])
        for r in s.groupBy("user_id", "session_start").agg(
            F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("ratings"),
            F.count_distinct("item_id").alias("items")).collect()
    }
    assert got == _sessions_brute(rows, 1800)
    assert got[(99, 1000)] == (2800, 2, 2) and got[(99, 4601)] == (4601, 2, 1)


def closes(spark, series_by_symbol):
    return quotes_df(spark, [("X", s, d, 1.0, 1.0, 1.0, c, 1, 1.0) for s, points in series_by_symbol.items() for d, c in points])


def days(n, start=dt.date(2019, 1, 1)):
    return [(start + dt.timedelta(i)).isoformat() for i in range(n)]


def test_total_return_by_hand(spark):
    quotes = closes(spark, {"A": [("2020-01-02", 10.0), ("2020-01-06", 11.0), ("2020-01-07", 0.0), ("2020-01-08", 4.0)]})
    paid = [("A", "2020-01-01", 9.0), ("A", "2020-01-02", 9.0), ("A", "2020-01-03", 1.0), ("A", "2020-01-03", 1.0), ("A", "2020-01-06", 0.5), ("A", "2020-01-09", 7.0)]
    dividends = spark.createDataFrame([("X", *p) for p in paid], "exchange string, symbol string, date string, dividends double")
    got = series.total_return_series(quotes, dividends)
    assert got.columns == ["symbol", "date", "close", "prev_close", "dividend", "total_return"]
    assert [tuple(r)[1:] for r in got.orderBy("date").collect()] == [
        ("2020-01-02", 10.0, None, None, None), ("2020-01-06", 11.0, 10.0, 1.5, 0.25), ("2020-01-07", 0.0, 11.0, 0.0, -1.0), ("2020-01-08", 4.0, 0.0, 0.0, None)]


def test_rolling_beta_brute_force(spark):
    rnd = random.Random(2)
    dates = days(40)
    walks = {"ZQX": [], "A": [], "B": [], "FLAT": []}
    for i, d in enumerate(dates):
        for s in walks:
            if s != "B" or i % 3:
                # a wild start, so that any influence of earlier points would show
                walks[s].append((d, 8.0 if s == "FLAT" else rnd.choice([1.0, 1e6]) if i < 9 else rnd.uniform(5, 6)))
    got = {(r.symbol, r.date): (r.window_size, r.beta) for r in series.rolling_beta(closes(spark, walks), points=7).collect()}
    returns = {s: {d: c / p - 1 for (_, p), (d, c) in zip(w, w[1:], strict=False)} for s, w in walks.items()}
    expected = 0
    for s in ("A", "B", "FLAT"):
        common = [(d, r, returns["ZQX"][d]) for d, r in sorted(returns[s].items()) if d in returns["ZQX"]]
        for i, (d, _, _) in enumerate(common):
            x, y = zip(*[c[1:] for c in common[max(0, i - 6) : i + 1]], strict=True)
            size, beta = got[s, d]
            expected += 1
            assert size == len(x)
            if len(set(x)) == 1 or len(set(y)) == 1:
                assert beta is None
            else:
                mx, my = sum(x) / len(x), sum(y) / len(y)
                exact = sum((a - mx) * (b - my) for a, b in zip(x, y, strict=True)) / sum((b - my) ** 2 for b in y)
                assert abs(beta - exact) <= 1e-9 * max(1, abs(exact))
    assert len(got) == expected


def test_max_drawdown_brute_force(spark):
    rnd = random.Random(7)
    made = {f"S{i}": [(d, float(rnd.randrange(0, 9))) for d in days(rnd.randrange(1, 15))] for i in range(40)} | {"UP": [(d, 1.0 + i) for i, d in enumerate(days(5))]}
    got = {r.symbol: tuple(r)[1:] for r in performance.max_drawdown(closes(spark, made)).collect()}
    for symbol, points in made.items():
        points = [(d, c) for d, c in points if c > 0]
        if not points:
            assert symbol not in got
            continue
        falls = [(c / max(x for _, x in points[: i + 1]) - 1, i) for i, (_, c) in enumerate(points)]
        fall, at = min(falls)
        peak = max(c for _, c in points[: at + 1])
        back = [d for d, c in points[at + 1 :] if c >= peak]
        dates = (max(d for d, c in points[:at] if c == peak), points[at][0], back[0] if back else None) if fall < 0 else (None, None, None)
        assert got[symbol] == (fall, *dates)


def test_event_study_counts_trading_days_not_dates(spark):
    quotes = closes(spark, {"A": [("2020-01-02", 10.0), ("2020-01-10", 20.0), ("2020-02-10", 10.0)], "B": [("2020-01-02", 10.0), ("2020-01-10", 10.0)]})
    dividends = spark.createDataFrame([("Y", "A", "2020-01-10", 1.0)] * 2 + [("Y", "A", "2020-01-11", 1.0), ("Y", "B", "2020-01-10", None)],
                                      "exchange string, symbol string, date string, dividends double")
    got = {r.offset: tuple(r)[1:] for r in performance.dividend_event_study(quotes, dividends, span=2).collect()}
    assert got == {-2: (0, None, None), -1: (0, None, None), 0: (1, 1.0, 0.5), 1: (1, -0.5, 0.0), 2: (0, None, None)}


def test_momentum_respects_calendar_gaps(spark):
    months = [f"{y}-{m:02d}-15" for y in (2019, 2020) for m in range(1, 13)]
    made = {s: [(d, 1.0 + i * step) for i, d in enumerate(months)] for i, (s, step) in enumerate([("A", 3.0), ("B", 1.0), ("C", 1.0)])}
    made["GAP"] = [p for p in made["A"] if not p[0].startswith("2020-01")]  # misses a month that two others look back to
    got = {r.month: r for r in performance.momentum_backtest(closes(spark, made), groups=3).collect()}
    assert sorted(got) == [f"2020-{m:02d}" for m in range(2, 13)]
    assert [got[f"2020-{m:02d}"].candidates for m in (2, 3, 4)] == [3, 4, 4]
    assert (got["2020-02"].held, got["2020-03"].held) == (1, 2)
    assert abs(got["2020-02"].portfolio_return - (40 / 37 - 1)) < 1e-12
    assert abs(got["2020-02"].market_return - (40 / 37 + 2 * 14 / 13 - 3) / 3) < 1e-12


def test_windows_over_many_quotes_get_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(series, "TASK_QUOTES", 10)
    quotes = spark.range(300).selectExpr(
        "'X' AS exchange", "IF(id % 3 = 0, 'ZQX', 'S' || id % 3) AS symbol", "string(date_add(DATE'2020-01-01', int(id / 3))) AS date",
        *[f"double(id % 7 + 1) AS {c}" for c in ("open", "high", "low", "close")], "id AS volume", "double(1) AS adj_close")
    dividends = spark.createDataFrame([("X", "S1", "2020-01-05", 1.0)], "exchange string, symbol string, date string, dividends double")
    assert series.total_return_series(quotes, dividends).rdd.getNumPartitions() == 30
    assert series.rolling_beta(quotes).rdd.getNumPartitions() == 30


def test_stored_rows_are_computed_once_and_kept_whole(spark):
    rows = spark.range(50, numPartitions=3).selectExpr("id", "IF(id % 2 = 0, id, null) AS half", "array(struct(id AS a, string(null) AS b)) AS pairs", "uuid() AS drawn")
    kept = stored(rows)
    assert kept.dtypes == rows.dtypes
    assert sorted(kept.collect()) == sorted(kept.collect())
    assert [tuple(r) for r in kept.orderBy("id").drop("drawn").collect()] == [tuple(r) for r in rows.drop("drawn").orderBy("id").collect()]
    assert stored(rows.where("id < 0")).count() == 0


def test_cut_frames_are_computed_once_without_a_cache(spark, monkeypatch):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    def cached(*_):
        raise AssertionError("the rows were cached")

    rows = spark.range(100, numPartitions=3).mapInArrow(counted, "id bigint")
    monkeypatch.setattr(type(rows), "persist", cached)
    kept = cut_lineage(rows)
    assert sorted(r.id for r in kept.collect()) == list(range(100))
    assert computed.value == 100
