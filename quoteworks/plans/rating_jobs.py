"""Jobs over the ratings log with its rater, movie, genre and occupation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import tables
from ..operators import publishing
from ..operators import ratings as rt
from ..operators.neighbours import similar_raters
from ..session import run_folder
from ..sources import ratings_release


def ratings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.ratings_summary(tables.ratings(spark, data_dir))


def rater_similarity_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten raters most similar to each rater."""
    return similar_raters(tables.ratings(spark, data_dir), 10)


def rater_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raters come back, by the month of their first rating."""
    return rt.rater_cohort_retention(tables.ratings(spark, data_dir))


def rating_data_release(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Publish the data set as text files at ``path``, check them by reading
    all of them back, and return their lines."""
    path = path or run_folder(spark, "ratings-release")
    ratings_release.write_release(path, *[read(spark, data_dir) for read in (tables.ratings, tables.raters, tables.movies, tables.genres, tables.occupations)])
    ratings_release.check_release(spark, path)
    return ratings_release.read_release_lines(spark, path)


def rater_anonymised_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rater profiles coarsened until at least five raters share each."""
    return publishing.anonymised_profiles(tables.raters(spark, data_dir), tables.occupations(spark, data_dir))


def ratings_research_set(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """A clean set of ratings under new ids and in random order, also written to
    ``path`` as texts with its raters and movies."""
    raters, movies = tables.raters(spark, data_dir), tables.movies(spark, data_dir)
    lines = publishing.research_set(tables.ratings(spark, data_dir), raters, movies)
    ratings_release.write_research_set(path or run_folder(spark, "research-set"), lines, raters, movies)
    return lines


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.movie_rating_stats(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.top_rated_movies(tables.ratings(spark, data_dir), tables.movies(spark, data_dir))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.genre_rating_stats(
        tables.ratings(spark, data_dir), tables.movies(spark, data_dir), tables.genres(spark, data_dir)
    )


def occupation_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.occupation_rating_stats(tables.ratings(spark, data_dir), tables.raters(spark, data_dir))


def age_gender_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.age_gender_cube(tables.ratings(spark, data_dir), tables.raters(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.rating_histogram(tables.ratings(spark, data_dir))


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.latest_rating_per_pair(tables.ratings(spark, data_dir))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.user_activity_profile(tables.ratings(spark, data_dir), tables.raters(spark, data_dir))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.orphan_ratings(
        tables.ratings(spark, data_dir), tables.raters(spark, data_dir), tables.movies(spark, data_dir)
    )


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.unrated_movies(tables.movies(spark, data_dir), tables.ratings(spark, data_dir))


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.duplicate_titles(tables.movies(spark, data_dir))


def release_year_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.release_year_genre_counts(tables.movies(spark, data_dir), tables.genres(spark, data_dir))


def user_genre_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.user_genre_preferences(
        tables.ratings(spark, data_dir), tables.movies(spark, data_dir), tables.genres(spark, data_dir)
    )


def popular_movies_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.popular_movies_by_occupation(
        tables.ratings(spark, data_dir), tables.raters(spark, data_dir), tables.movies(spark, data_dir)
    )


def rater_profile_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.rater_profile_clean(tables.raters(spark, data_dir), tables.occupations(spark, data_dir))


def ratings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.ratings_by_month(tables.ratings(spark, data_dir))


def user_rating_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.user_rating_zscores(tables.ratings(spark, data_dir))


def rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.rating_sessions(tables.ratings(spark, data_dir), 1800)


def approx_distinct_raters_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.approx_distinct_raters(tables.ratings(spark, data_dir))


def heavy_hitter_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.heavy_hitter_movies(tables.ratings(spark, data_dir), 0.001)


# Expected-result SQL (DuckDB dialect) for the jobs above.

RATINGS_SUMMARY_SQL = """
SELECT count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items, count(*) AS ratings,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings)) AS pairs
FROM ratings
"""

MOVIE_STATS_SQL = """
SELECT r.item_id, m.title, count(rating) AS ratings, count(DISTINCT user_id) AS raters,
       avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating
FROM ratings r LEFT JOIN movies m USING (item_id) GROUP BY r.item_id, m.title
"""

TOP_RATED_SQL = """
WITH m AS (SELECT avg(rating) AS m FROM ratings WHERE rating IS NOT NULL),
p AS (SELECT item_id, count(*) AS n_ratings, sum(rating) AS s FROM ratings
      WHERE rating IS NOT NULL GROUP BY item_id),
s AS (SELECT item_id, n_ratings, s / n_ratings AS mean_rating,
             (s + 10 * (SELECT m FROM m)) / (n_ratings + 10) AS score FROM p)
SELECT CAST(row_number() OVER (ORDER BY score DESC, n_ratings DESC, item_id) AS INTEGER) AS rank,
       s.item_id, mv.title, n_ratings, mean_rating, score
FROM s LEFT JOIN movies mv USING (item_id)
ORDER BY score DESC, n_ratings DESC, item_id LIMIT 20
"""

MOVIE_GENRES_CTE = """
mg AS (SELECT item_id, g.genre_id, g.genre
       FROM (UNPIVOT (SELECT * EXCLUDE (title, release_date, video_release_date, url) FROM movies)
             ON COLUMNS(* EXCLUDE (item_id)) INTO NAME genre VALUE flag) u
       JOIN genres g ON g.genre = u.genre WHERE flag = 1)
"""

GENRE_STATS_SQL = f"""
WITH {MOVIE_GENRES_CTE},
j AS (SELECT mg.genre_id, r.item_id, r.rating FROM ratings r JOIN mg USING (item_id)
      WHERE r.rating IS NOT NULL)
SELECT g.genre, g.genre_id, count(j.rating) AS ratings, count(DISTINCT j.item_id) AS movies_rated,
       avg(j.rating) AS mean_rating
FROM genres g LEFT JOIN j USING (genre_id) GROUP BY g.genre, g.genre_id
"""

OCCUPATION_STATS_SQL = """
SELECT lower(trim(p.occupation, ' \t\n\r\x0b\f')) AS occupation, count(DISTINCT r.user_id) AS raters,
       count(*) AS ratings, avg(r.rating) AS mean_rating
FROM ratings r LEFT JOIN raters p USING (user_id) WHERE r.rating IS NOT NULL GROUP BY 1
"""

AGE_GENDER_SQL = """
SELECT age_band, gender, grouping(age_band) = 0 AS by_age, grouping(gender) = 0 AS by_gender,
       count(*) AS ratings, count(DISTINCT user_id) AS raters, avg(rating) AS mean_rating
FROM (SELECT r.user_id, r.rating, CAST(floor(p.age / 10) * 10 AS INTEGER) AS age_band,
             upper(trim(p.gender, ' \t\n\r\x0b\f')) AS gender
      FROM ratings r JOIN raters p USING (user_id) WHERE r.rating IS NOT NULL)
GROUP BY CUBE (age_band, gender)
"""

HISTOGRAM_SQL = """
SELECT rating, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM ratings GROUP BY rating
"""

COHORT_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(year(make_timestamp(ts * 1000000)) * 12 + month(make_timestamp(ts * 1000000)) - 1 AS INTEGER) AS month
           FROM ratings WHERE ts IS NOT NULL),
f AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS first FROM m),
s AS (SELECT first, count(DISTINCT user_id) AS cohort_size FROM f GROUP BY first)
SELECT format('{:04d}-{:02d}', first // 12, first % 12 + 1) AS cohort, month - first AS months_since, cohort_size,
       count(*) AS active, count(*) / cohort_size AS retention
FROM f JOIN s USING (first) GROUP BY first, month, cohort_size
"""

NEIGHBOURS_SQL = """
WITH c AS (SELECT user_id, item_id, rating FROM
             (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC NULLS LAST, pos DESC) AS k FROM ratings)
           WHERE k = 1 AND rating IS NOT NULL),
n AS (SELECT user_id, sqrt(sum(rating * rating)) AS norm FROM c GROUP BY user_id),
p AS (SELECT a.user_id, b.user_id AS neighbour_id, count(*) AS common, sum(a.rating * b.rating) AS product
      FROM c a JOIN c b ON a.item_id = b.item_id AND a.user_id <> b.user_id GROUP BY ALL),
s AS (SELECT p.*, product / (n.norm * o.norm) AS similarity FROM p JOIN n USING (user_id) JOIN n o ON o.user_id = neighbour_id
      WHERE n.norm > 0 AND o.norm > 0)
SELECT user_id, CAST(rank AS INTEGER) AS rank, neighbour_id, common, similarity FROM
  (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY similarity DESC, neighbour_id) AS rank FROM s) WHERE rank <= 10
"""


def _release_sql(text: str, columns: str, table: str, order: str, separator: str = "'|'") -> str:
    fields = ", ".join(f"translate(coalesce(CAST({c} AS VARCHAR), ''), chr(9) || chr(10) || chr(13) || '|', '    ')" for c in columns.split())
    return f"SELECT '{text}' AS file, row_number() OVER (ORDER BY {order}) AS line_no, concat_ws({separator}, {fields}) AS line FROM {table}"


RELEASE_SQL = " UNION ALL ".join([
    _release_sql("u.data", "user_id item_id rating ts", "ratings", "pos", "chr(9)"),
    _release_sql("u.user", "user_id age gender occupation zip", "raters", "user_id"),
    _release_sql("u.item", " ".join(["item_id title release_date video_release_date url", *ratings_release.GENRES]), "movies", "item_id"),
    _release_sql("u.genre", "genre genre_id", "genres", "genre_id, genre"),
    _release_sql("u.occupation", "occupation", "occupations", "occupation"),
    "SELECT 'u.info', 1, count(*) || ' users' FROM raters", "SELECT 'u.info', 2, count(*) || ' items' FROM movies",
    "SELECT 'u.info', 3, count(*) || ' ratings' FROM ratings"])

LATEST_PAIR_SQL = """
SELECT user_id, item_id, pos, rating, ts, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                               ORDER BY ts DESC NULLS LAST, pos DESC) AS k,
         count(*) OVER (PARTITION BY user_id, item_id) AS versions
  FROM ratings) WHERE k = 1
"""

ACTIVITY_SQL = """
SELECT user_id, count(*) AS rows, count(DISTINCT item_id) AS items, min(ts) AS first_ts,
       max(ts) AS last_ts, avg(rating) AS mean_rating,
       user_id IN (SELECT user_id FROM raters) AS known
FROM ratings GROUP BY user_id
"""

ORPHAN_SQL = """
SELECT pos, user_id, item_id, user_id NOT IN (SELECT user_id FROM raters) AS missing_user,
       item_id NOT IN (SELECT item_id FROM movies) AS missing_item
FROM ratings
WHERE user_id NOT IN (SELECT user_id FROM raters) OR item_id NOT IN (SELECT item_id FROM movies)
"""

UNRATED_SQL = """
SELECT item_id, title FROM movies WHERE item_id NOT IN (SELECT item_id FROM ratings)
"""

DUPLICATE_TITLES_SQL = """
SELECT lower(trim(regexp_replace(nfc_normalize(title), '\\s+', ' ', 'g'))) AS title_key,
       count(*) AS movies, list_sort(list(item_id)) AS item_ids
FROM movies GROUP BY 1 HAVING count(*) >= 2
"""

RELEASE_YEAR_GENRE_SQL = f"""
WITH {MOVIE_GENRES_CTE}
SELECT TRY_CAST(right(m.release_date, 4) AS INTEGER) AS year, mg.genre_id, mg.genre,
       count(*) AS movies
FROM mg JOIN movies m USING (item_id) GROUP BY 1, 2, 3
"""

GENRE_PREFERENCE_SQL = f"""
WITH {MOVIE_GENRES_CTE},
p AS (SELECT r.user_id, mg.genre_id, mg.genre, count_if(r.rating >= 4) AS liked, count(*) AS rated
      FROM ratings r JOIN mg USING (item_id) WHERE r.rating IS NOT NULL
      GROUP BY r.user_id, mg.genre_id, mg.genre)
SELECT user_id, genre, genre_id, liked, rated FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY liked DESC, genre_id) AS k FROM p)
WHERE k = 1 AND liked > 0
"""

POPULAR_BY_OCCUPATION_SQL = """
WITH c AS (SELECT lower(trim(p.occupation, ' \t\n\r\x0b\f')) AS occupation, r.item_id,
                  count(DISTINCT r.user_id) AS raters
           FROM ratings r JOIN raters p USING (user_id) GROUP BY 1, 2),
k AS (SELECT *, row_number() OVER (PARTITION BY occupation ORDER BY raters DESC, item_id) AS rank
      FROM c)
SELECT occupation, CAST(rank AS INTEGER) AS rank, k.item_id, m.title, raters
FROM k LEFT JOIN movies m USING (item_id) WHERE rank <= 3
"""

RATER_CLEAN_SQL = """
SELECT user_id, age,
       CASE WHEN upper(trim(gender, ' \t\n\r\x0b\f')) IN ('M', 'F') THEN upper(trim(gender, ' \t\n\r\x0b\f')) END AS gender,
       CASE WHEN lower(trim(occupation, ' \t\n\r\x0b\f')) IN (SELECT occupation FROM occupations)
            THEN lower(trim(occupation, ' \t\n\r\x0b\f')) END AS occupation,
       CASE WHEN regexp_full_match(substr(zip, 1, 5), '[0-9]{5}') THEN substr(zip, 1, 5) END AS zip5,
       zip AS zip_raw
FROM raters
"""

def _released_sql(level: int, kept: str) -> str:
    """The raters that one level releases, and those it leaves to the next."""
    return f"""
s{level} AS (SELECT *, count(*) OVER (PARTITION BY {kept}) >= 5 AS enough FROM r{level}),
r{level + 1} AS (SELECT * EXCLUDE (enough) FROM s{level} WHERE NOT enough)"""


ANONYMISED_SQL = f"""
WITH r1 AS (SELECT *, age // 10 * 10 AS decade, substr(zip5, 1, 3) AS zip3, substr(zip5, 1, 1) AS zip1 FROM ({RATER_CLEAN_SQL})),
{_released_sql(1, "age, gender, occupation, zip3")}, {_released_sql(2, "decade, gender, occupation, zip1")},
{_released_sql(3, "decade, gender, occupation")}, {_released_sql(4, "decade, gender")}, {_released_sql(5, "true")}
SELECT user_id, 1 AS level, age::BIGINT AS age_from, age::BIGINT AS age_to, gender, occupation, zip3 AS zip_prefix FROM s1 WHERE enough
UNION ALL SELECT user_id, 2, decade, decade + 9, gender, occupation, zip1 FROM s2 WHERE enough
UNION ALL SELECT user_id, 3, decade, decade + 9, gender, occupation, NULL FROM s3 WHERE enough
UNION ALL SELECT user_id, 4, decade, decade + 9, gender, NULL, NULL FROM s4 WHERE enough
UNION ALL SELECT user_id, 5, NULL, NULL, NULL, NULL, NULL FROM s5 WHERE enough
"""

# line_no is random: this numbers the lines by their new ids instead
RESEARCH_SET_SQL = f"""
WITH c AS (SELECT * FROM ({LATEST_PAIR_SQL}) WHERE rating IS NOT NULL AND ts IS NOT NULL AND item_id IN (SELECT item_id FROM movies)
           AND user_id IN (SELECT user_id FROM raters WHERE age IS NOT NULL AND trim(gender, ' \t\n\r\x0b\f') <> ''
                           AND trim(occupation, ' \t\n\r\x0b\f') <> '' AND trim(zip, ' \t\n\r\x0b\f') <> '')),
k AS (SELECT * FROM c QUALIFY count(*) OVER (PARTITION BY user_id) >= 20)
SELECT row_number() OVER (ORDER BY user_id, item_id) AS line_no,
       dense_rank() OVER (ORDER BY user_id) AS user_id, dense_rank() OVER (ORDER BY item_id) AS item_id, rating, ts,
       user_id AS source_user_id, item_id AS source_item_id FROM k
"""

RATINGS_BY_MONTH_SQL = """
WITH t AS (SELECT *, strftime(to_timestamp(ts) AT TIME ZONE 'UTC', '%Y-%m') AS month
           FROM ratings WHERE ts IS NOT NULL),
f AS (SELECT user_id, strftime(to_timestamp(min(ts)) AT TIME ZONE 'UTC', '%Y-%m') AS month
      FROM t GROUP BY user_id)
SELECT month, count(*) AS ratings, count(DISTINCT user_id) AS raters,
       (SELECT count(*) FROM f WHERE f.month = t.month) AS new_raters, avg(rating) AS mean_rating
FROM t GROUP BY month
"""

ZSCORES_SQL = """
SELECT pos, user_id, rating,
       CASE WHEN stddev_samp(rating) OVER w > 0
            THEN (rating - avg(rating) OVER w) / stddev_samp(rating) OVER w END AS z
FROM ratings WHERE rating IS NOT NULL WINDOW w AS (PARTITION BY user_id)
"""

SESSIONS_SQL = """
WITH t AS (SELECT user_id, item_id, ts,
                  CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= 1800
                       THEN 0 ELSE 1 END AS new
           FROM ratings WHERE ts IS NOT NULL),
s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts, new DESC
                               ROWS UNBOUNDED PRECEDING) AS sid FROM t)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS ratings,
       count(DISTINCT item_id) AS items
FROM s GROUP BY user_id, sid
"""

HEAVY_HITTERS_SQL = """
SELECT item_id, CAST(count(*) AS DOUBLE) AS est_count FROM ratings GROUP BY item_id
HAVING count(*) >= 0.001 * (SELECT count(*) FROM ratings)
"""
