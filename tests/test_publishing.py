"""Anonymised profiles, the research set of ratings and the comparison of recommenders."""

import random
from collections import Counter

import duckdb
import pytest

from quoteworks.operators import publishing
from quoteworks.operators.publishing import PROFILE_COLUMNS, anonymised_profiles, research_set
from quoteworks.operators.recommenders import compare_recommenders
from quoteworks.plans import rating_jobs
from quoteworks.session import stored
from quoteworks.sources import ratings_release

RATINGS = "pos bigint, user_id bigint, item_id bigint, rating int, ts bigint"
RATERS = ratings_release.TEXTS["u.user"]


@pytest.fixture(scope="module")
def occupations(spark):
    return spark.createDataFrame([("artist",), ("writer",)], "occupation string")


def test_every_published_profile_is_shared(spark, occupations):
    rnd = random.Random(4)
    people = [(i, rnd.choice([None, 7, 31, 38]), rnd.choice(["m", " F", "x", None]), rnd.choice(["Artist", "writer ", None]),
               rnd.choice(["02139", "02199-1", "9", None])) for i in range(300)]
    rows = anonymised_profiles(spark.createDataFrame(people + people[:50], RATERS), occupations).collect()
    assert len({r.user_id for r in rows}) == len(rows) >= 296
    assert {1, 2, 3} <= {r.level for r in rows}
    assert min(Counter(tuple(r[c] for c in PROFILE_COLUMNS) for r in rows).values()) >= 5


def test_profiles_are_coarsened_only_as_far_as_needed(spark, occupations):
    # invented raters: five alike, five alike but for the age and zip, one alone
    people = [(i, 31, "M", "artist", "02139") for i in range(5)] + [(10 + i, 40 + i, "F", None, f"1{i}000") for i in range(5)] + [(99, 70, None, "writer", None)]
    rows = {r.user_id: tuple(r)[1:] for r in anonymised_profiles(spark.createDataFrame(people, RATERS), occupations).collect()}
    assert rows == {i: (1, 31, 31, "M", "artist", "021") for i in range(5)} | {10 + i: (2, 40, 49, "F", None, "1") for i in range(5)}


def test_no_raters_no_profiles(spark, occupations):
    assert anonymised_profiles(spark.createDataFrame([], RATERS), occupations).count() == 0


def test_research_set(spark, data_root, scratch):
    data_dir, path = f"{data_root}/odd", f"{scratch}/set"
    rows = rating_jobs.ratings_research_set(spark, data_dir, path).collect()
    con = duckdb.connect()
    for table in ("ratings", "raters", "movies"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    assert sorted(tuple(r)[1:] for r in rows) == sorted(r[1:] for r in con.sql(rating_jobs.RESEARCH_SET_SQL).fetchall())
    assert sorted(r.line_no for r in rows) == list(range(1, len(rows) + 1))

    lines = ratings_release.read_text(spark, path, "u.data").orderBy("line_no").collect()
    rows.sort(key=lambda r: r.line_no)
    assert [tuple(r)[1:] for r in lines] == [(r.user_id, r.item_id, r.rating, r.ts) for r in rows]
    # in random order about half of all neighbours ascend
    assert 0.4 < sum(a.user_id < b.user_id for a, b in zip(rows, rows[1:])) / len(rows) < 0.6
    for name, key in (("u.user", "user_id"), ("u.item", "item_id")):
        ids = [r[key] for r in ratings_release.read_text(spark, path, name).orderBy("line_no").collect()]
        assert ids == sorted({r[key] for r in rows})


def test_research_set_needs_complete_profiles_and_enough_ratings(spark):
    raters = spark.createDataFrame([(1, 20, "M", "x", "1"), (2, 20, "M", " \t", "1"), (3, 20, "F", "x", "1"), (4, None, "F", "x", "1")], RATERS)
    log = [(u, i, 3, 5) for u in (1, 2, 4) for i in (7, 8)] + [(3, 7, 3, 5), (3, 8, None, 6), (3, 9, 2, 5), (1, 7, 4, 9)]
    ratings = spark.createDataFrame([(p, *r) for p, r in enumerate(log)], RATINGS)
    movies = spark.createDataFrame([(7,), (8,)], "item_id bigint")
    rows = research_set(ratings, raters, movies, least=2).collect()
    assert sorted(tuple(r)[1:] for r in rows) == [(1, 1, 4, 9, 1, 7), (1, 2, 3, 5, 1, 8)]
    assert research_set(ratings.limit(0), raters, movies).count() == 0


def test_profiles_are_looked_up_by_user_not_by_rating(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(publishing, "stored", lambda rows: kept.append(rows) or stored(rows))
    # invented raters: the first has two rows of which one is complete, the third has none
    raters = spark.createDataFrame([(1, None, "M", "x", "1"), (1, 20, "M", "x", "1"), (2, 20, None, "x", "1"), (None, 20, "M", "x", "1")], RATERS)
    log = [(u, i, 3, 5) for u in (1, 2, 3) for i in (7, 8, 9)]
    ratings = spark.createDataFrame([(p, *r) for p, r in enumerate(log * 2)], RATINGS)
    movies = spark.createDataFrame([(7,), (8,), (8,), (None,)], "item_id bigint")
    rows = research_set(ratings, raters, movies, least=2).collect()
    assert sorted(tuple(r)[1:] for r in rows) == [(1, 1, 3, 5, 1, 7), (1, 2, 3, 5, 1, 8)]
    # the ratings themselves meet only the movies
    assert kept[0]._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1


def test_comparison_without_ratings(spark, occupations):
    none = spark.createDataFrame([], RATINGS)
    flags = ", ".join(f"{g} int" for g in ratings_release.GENRES)
    movies = spark.createDataFrame([], f"item_id bigint, title string, release_date string, video_release_date string, url string, {flags}")
    genres = spark.createDataFrame([("war", 17)], "genre string, genre_id int")
    rows = compare_recommenders(none, none, spark.createDataFrame([], RATERS), occupations, movies, genres).collect()
    assert sorted(map(tuple, rows)) == [(name, 0, 0, 0, 0, None, None) for name in ("genre", "occupation", "popular")]
