"""Approximate jobs checked against exact answers within their error bounds."""

import duckdb
import pytest

from quoteworks.plans import market_jobs, rating_jobs


def con_for(data_dir):
    con = duckdb.connect()
    for t in ["daily_quotes", "ratings"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_distinct_estimates_within_five_percent(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    con = con_for(d)
    exact = dict(con.sql("SELECT item_id, count(DISTINCT user_id) FROM ratings GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in rating_jobs.approx_distinct_raters_per_movie(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    exact_years = dict(con.sql("""
        SELECT CAST(substr(date, 1, 4) AS INTEGER), count(DISTINCT symbol) FROM daily_quotes
        WHERE regexp_full_match(date, '[0-9]{4}[-][0-9]{2}[-][0-9]{2}')
           OR regexp_full_match(date, '[0-9]{4}/[0-9]{2}/[0-9]{2}') GROUP BY 1""").fetchall())
    got_years = {r[0]: r[1] for r in market_jobs.approx_distinct_symbols_per_year(spark, d).collect()}
    assert set(got_years) == set(exact_years)
    assert all(abs(got_years[k] - v) <= 0.05 * v for k, v in exact_years.items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quartiles_within_rank_error(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    values = {}
    for sym, vol in con_for(d).sql(
            "SELECT symbol, volume FROM daily_quotes WHERE symbol IS NOT NULL AND volume IS NOT NULL").fetchall():
        values.setdefault(sym, []).append(vol)
    got = {r["symbol"]: r for r in market_jobs.approx_volume_quantiles(spark, d).collect()}
    assert set(got) == set(values)
    for sym, vs in values.items():
        n = len(vs)
        assert got[sym]["n_values"] == n
        for p, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            v = got[sym][col]
            assert sum(1 for x in vs if x < v) <= p * n + 0.01 * n
            assert sum(1 for x in vs if x <= v) >= p * n - 0.01 * n


def test_heavy_hitters_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    counts = dict(con_for(d).sql("SELECT item_id, count(*) FROM ratings GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r[0]: r[1] for r in rating_jobs.heavy_hitter_movies(spark, d).collect()}
    assert all(i in got for i, c in counts.items() if c >= 0.001 * n)
    assert all(counts[i] >= 0.0005 * n and abs(got[i] - counts[i]) <= 0.0001 * n for i in got)
