"""How many held-out movies are found by lists of what others rate most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .positions import number_rows
from .ratings import movie_genres, rater_profile_clean, user_genre_preferences

RECOMMENDERS = ["popular", "occupation", "genre"]


def compare_recommenders(train: DataFrame, test: DataFrame, raters: DataFrame, occupations: DataFrame, movies: DataFrame, genres: DataFrame, n: int = 10) -> DataFrame:
    """Hits, precision and recall of three recommenders for all users with a row in ``train``.

    Each lists the ``n`` movies with most training rows that the user has none for, ties
    going to the smaller id.  ``popular`` counts all rows, ``occupation`` those of users with the
    same cleaned occupation (unknown ones are one group) and ``genre`` those of movies in the
    user's favourite genre; who has none gets no list.  Relevant are the users'
    distinct movies in ``test``.  Shares of nothing are null.

    No list is built.  All movies of a ranking have a place in it, and a user's
    list reaches as far as ``n`` places without a movie of their own.  A
    held-out movie is in it if fewer than ``n`` such places come before, which
    takes only the user's own movies, at most one row for each.
    """
    pairs = stored(train.groupBy("user_id", "item_id").agg(F.count("*").alias("rows")))
    users = pairs.select("user_id").distinct()
    known = rater_profile_clean(raters, occupations).groupBy("user_id").agg(F.min("occupation").alias("occupation"))
    favourite = user_genre_preferences(train, movies, genres).select("user_id", "genre")

    def ranking(recommender: str, taste=None):
        """What a user's list is taken from: in structs, null equals null."""
        return F.struct(F.lit(recommender).alias("recommender"), F.lit(taste).cast("string").alias("taste"))

    rankings = F.array_compact(F.array(
        ranking("popular"), ranking("occupation", F.col("occupation")), F.when(F.col("genre").isNotNull(), ranking("genre", F.col("genre")))))
    users = stored(users.join(known, "user_id", "left").join(favourite, "user_id", "left").select("user_id", "occupation", rankings.alias("rankings")))

    by_occupation = pairs.join(users, "user_id").groupBy("occupation", "item_id").agg(F.sum("rows").alias("rows"))
    popular = pairs.groupBy("item_id").agg(F.sum("rows").alias("rows"))
    scores = (
        popular.select(ranking("popular").alias("ranking"), "item_id", "rows")
        .union(by_occupation.select(ranking("occupation", F.col("occupation")), "item_id", "rows"))
        .union(popular.join(movie_genres(movies, genres), "item_id").select(ranking("genre", F.col("genre")), "item_id", "rows")))
    places = number_rows(scores, [F.desc("rows"), F.asc("item_id")], groups=["ranking"], name="place")
    sizes = places.groupBy("ranking").agg(F.count("*").alias("size"))

    wanted = test.join(users, "user_id", "left_semi").select("user_id", "item_id").distinct()
    own = pairs.select("user_id", "item_id", F.lit(True).alias("owned")).union(wanted.withColumn("owned", F.lit(False)))
    own = own.groupBy("user_id", "item_id").agg(F.max("owned").alias("owned"))
    placed = own.join(users, "user_id").select("user_id", "item_id", "owned", F.explode("rankings").alias("ranking")).join(places, ["ranking", "item_id"])
    before = Window.partitionBy("user_id", "ranking").orderBy("place")
    free_before = F.col("place") - 1 - F.count_if("owned").over(before)
    per_user = placed.withColumn("hit", ~F.col("owned") & (free_before < n)).groupBy("user_id", "ranking").agg(
        F.count_if("owned").alias("owned"), F.count_if("hit").alias("hits"))
    found = per_user.join(sizes, "ranking").groupBy("ranking.recommender").agg(
        F.sum(F.least(F.lit(n), F.col("size") - F.col("owned"))).alias("listed"), F.sum("hits").alias("hits"))

    relevant = wanted.agg(F.count("*")).scalar()
    totals = users.agg(F.count("*").alias("users")).select(
        F.explode(F.array(*map(F.lit, RECOMMENDERS))).alias("recommender"), "users", relevant.alias("relevant"))
    counted = totals.join(found, "recommender", "left").fillna(0, ["listed", "hits"])
    return counted.select(
        "recommender", "users", "listed", "relevant", "hits",
        F.try_divide("hits", "listed").alias("precision"), F.try_divide("hits", "relevant").alias("recall"))
