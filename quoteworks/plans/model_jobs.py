"""Model jobs over the ratings log: biases, fold errors, recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import tables
from ..operators import models, splits
from ..operators.ratings import rated
from ..operators.recommenders import compare_recommenders
from ..session import cut_lineage, stored
from .rating_jobs import MOVIE_GENRES_CTE, RATER_CLEAN_SQL
from .split_jobs import HOLDOUT_CTE, HOLDOUTS, holdout_frames


def rating_baseline_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and movie biases after ten rounds of damped alternating updates."""
    return models.bias_table(rated(tables.ratings(spark, data_dir)), 10)


def item_mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.item_mean_fold_errors(tables.ratings(spark, data_dir), 5)


def matrix_factorization_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.factorization_fold_errors(tables.ratings(spark, data_dir), 5)


def first_holdout_training(ratings: DataFrame) -> DataFrame:
    """The ua holdout's training rows (ordinals 1-10 test, capped at 100,000)
    that carry a rating."""
    labelled = splits.holdout_split(ratings.select("pos", "user_id", "item_id", "rating"),
                                    1, 10, 100000)
    return rated(labelled.where(F.col("split") == "base"))


def top_n_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unseen movies per user from the training-popularity model."""
    train = cut_lineage(first_holdout_training(tables.ratings(spark, data_dir)))
    return models.top_unrated_items(train, models.popularity_scores(train), 10)


def popular_item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.popular_item_similarity(tables.ratings(spark, data_dir), 200)


def recommender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether lists fitted to a user's occupation or favourite genre find more
    held-out movies than plain popularity, on both holdouts."""
    tests = [read(spark, data_dir) for read in (tables.raters, tables.occupations, tables.movies, tables.genres)]
    frames = stored(holdout_frames(tables.ratings(spark, data_dir).select("pos", "user_id", "item_id", "rating")))
    found = None
    for holdout, *_ in HOLDOUTS:
        rows = frames.where(F.col("holdout") == holdout)
        compared = compare_recommenders(rated(rows.where("split = 'base'")), rows.where("split = 'test'"), *tests)
        compared = compared.select(F.lit(holdout).alias("holdout"), "*")
        found = compared if found is None else found.union(compared)
    return found


# Expected-result SQL (DuckDB dialect) for the jobs above.

ITEM_MEAN_RMSE_SQL = """
WITH r AS (SELECT *, row_number() OVER (ORDER BY pos) AS rk, count(*) OVER () AS n FROM ratings),
b AS (SELECT item_id, rating, CAST(floor((rk - 1) * 5 / n) + 1 AS INTEGER) AS blk FROM r
      WHERE rating IS NOT NULL),
f AS (SELECT CAST(fold AS INTEGER) AS fold FROM range(1, 6) t(fold)),
tr AS (SELECT f.fold, b.item_id, avg(b.rating) AS m FROM f JOIN b ON b.blk <> f.fold
       GROUP BY f.fold, b.item_id),
g AS (SELECT f.fold, avg(b.rating) AS gm, count(*) AS n_train FROM f JOIN b ON b.blk <> f.fold
      GROUP BY f.fold),
te AS (SELECT f.fold, b.* FROM f JOIN b ON b.blk = f.fold)
SELECT te.fold, g.n_train, count(*) AS n_test, count(tr.m) AS covered,
       sqrt(avg(power(coalesce(tr.m, g.gm) - te.rating, 2))) AS rmse
FROM te JOIN g USING (fold) LEFT JOIN tr ON tr.fold = te.fold AND tr.item_id = te.item_id
GROUP BY te.fold, g.n_train
"""

TOP_N_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pos) AS ordinal FROM ratings),
c AS (SELECT pos, row_number() OVER (ORDER BY pos) AS k FROM o WHERE ordinal BETWEEN 1 AND 10),
t AS (SELECT o.* FROM o LEFT JOIN c USING (pos)
      WHERE NOT (c.k IS NOT NULL AND c.k <= 100000) AND o.rating IS NOT NULL),
p AS (SELECT item_id, count(*) AS cnt FROM t GROUP BY item_id),
u AS (SELECT DISTINCT user_id FROM t),
cand AS (SELECT u.user_id, p.item_id, p.cnt FROM u, p
         WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = u.user_id AND t.item_id = p.item_id)),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY cnt DESC, item_id) AS rank FROM cand)
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, CAST(cnt AS DOUBLE) AS score FROM k
WHERE rank <= 10
"""

SIMILARITY_SQL = """
WITH cur AS (SELECT user_id, item_id, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, item_id
                                 ORDER BY ts DESC NULLS LAST, pos DESC) AS k FROM ratings)
  WHERE k = 1 AND rating IS NOT NULL),
pop AS (SELECT item_id FROM cur GROUP BY item_id ORDER BY count(*) DESC, item_id LIMIT 200),
c AS (SELECT * FROM cur WHERE item_id IN (SELECT item_id FROM pop)),
nrm AS (SELECT item_id, sqrt(sum(rating * rating)) AS nr FROM c GROUP BY item_id)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS common,
       sum(a.rating * b.rating) / (na.nr * nb.nr) AS cosine
FROM c a JOIN c b ON a.user_id = b.user_id AND a.item_id < b.item_id
JOIN nrm na ON na.item_id = a.item_id JOIN nrm nb ON nb.item_id = b.item_id
GROUP BY a.item_id, b.item_id, na.nr, nb.nr
"""

COMPARISON_SQL = f"""{HOLDOUT_CTE}, {MOVIE_GENRES_CTE},
t AS (SELECT * FROM l WHERE split = 'base' AND rating IS NOT NULL),
clean AS (SELECT user_id, min(occupation) AS occupation FROM ({RATER_CLEAN_SQL}) GROUP BY user_id),
liked AS (SELECT holdout, user_id, genre, genre_id, count_if(rating >= 4) AS n FROM t JOIN mg USING (item_id) GROUP BY ALL),
fav AS (SELECT * FROM liked WHERE n > 0 QUALIFY row_number() OVER (PARTITION BY holdout, user_id ORDER BY n DESC, genre_id) = 1),
u AS (SELECT DISTINCT t.holdout, t.user_id, coalesce(clean.occupation, '-') AS occupation, fav.genre
      FROM t LEFT JOIN clean USING (user_id) LEFT JOIN fav ON fav.holdout = t.holdout AND fav.user_id = t.user_id),
tastes AS (SELECT holdout, user_id, 'popular' AS recommender, '' AS taste FROM u
           UNION ALL SELECT holdout, user_id, 'occupation', occupation FROM u
           UNION ALL SELECT holdout, user_id, 'genre', genre FROM u WHERE genre IS NOT NULL),
scores AS (SELECT holdout, 'popular' AS recommender, '' AS taste, item_id, count(*) AS n FROM t GROUP BY ALL
           UNION ALL SELECT t.holdout, 'occupation', u.occupation, item_id, count(*) FROM t JOIN u USING (holdout, user_id) GROUP BY ALL
           UNION ALL SELECT holdout, 'genre', mg.genre, item_id, count(*) FROM t JOIN mg USING (item_id) GROUP BY ALL),
lists AS (SELECT holdout, recommender, user_id, item_id FROM tastes JOIN scores USING (holdout, recommender, taste)
          ANTI JOIN t USING (holdout, user_id, item_id)
          QUALIFY row_number() OVER (PARTITION BY holdout, recommender, user_id ORDER BY n DESC, item_id) <= 10),
w AS (SELECT DISTINCT holdout, user_id, item_id FROM l SEMI JOIN u USING (holdout, user_id) WHERE split = 'test'),
r AS (SELECT h.holdout, recommender, (SELECT count(*) FROM u WHERE u.holdout = h.holdout) AS users,
             (SELECT count(*) FROM lists x WHERE x.holdout = h.holdout AND x.recommender = n.recommender) AS listed,
             (SELECT count(*) FROM w WHERE w.holdout = h.holdout) AS relevant,
             (SELECT count(*) FROM lists x JOIN w USING (holdout, user_id, item_id)
              WHERE x.holdout = h.holdout AND x.recommender = n.recommender) AS hits
      FROM h, (VALUES ('popular'), ('occupation'), ('genre')) n(recommender))
SELECT *, hits / nullif(listed, 0) AS precision, hits / nullif(relevant, 0) AS recall FROM r
"""
