"""Statistics over the ratings log and its rater and movie tables.

Ratings are reduced per user or per movie before they meet a dimension
table, so very active users and very popular movies become one row each
before any join; the joins then involve one row per key on both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import utc_day, utc_month
from ..functions.text import trimmed
from .positions import top_k_per_group
from .text_keys import title_key

MOVIE_INFO_COLUMNS = ("item_id", "title", "release_date", "video_release_date", "url")


def rated(ratings: DataFrame) -> DataFrame:
    """Rows that carry a rating value."""
    return ratings.where(F.col("rating").isNotNull())


def movie_genres(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """(item_id, genre_id, genre) for every genre flag set on a movie.

    The flag columns are the movie columns named in ``genres``; the unpivot
    runs per movie row and the join with the fixed genre list resolves ids.
    """
    flags = [c for c in movies.columns if c not in MOVIE_INFO_COLUMNS]
    long = movies.unpivot("item_id", flags, "genre", "flag").where(F.col("flag") == 1)
    return long.join(genres, "genre").select("item_id", "genre_id", "genre")


def ratings_summary(ratings: DataFrame) -> DataFrame:
    return ratings.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("item_id").alias("items"),
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id", "item_id").alias("pairs"),
    )


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    per = ratings.groupBy("item_id").agg(
        F.count("rating").alias("ratings"),
        F.count_distinct("user_id").alias("raters"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
    )
    return per.join(movies.select("item_id", "title"), "item_id", "left").select(
        "item_id", "title", "ratings", "raters", "mean_rating", "stddev_rating"
    )


def top_rated_movies(ratings: DataFrame, movies: DataFrame, n: int = 20,
                     damping: int = 10) -> DataFrame:
    """Top movies by damped mean (s + damping*m) / (count + damping), which
    pulls thinly rated movies toward the overall mean m."""
    r = rated(ratings)
    m = r.agg(F.avg("rating")).scalar()
    per = r.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("_s")
    )
    scored = per.select(
        "item_id",
        "n_ratings",
        (F.col("_s") / F.col("n_ratings")).alias("mean_rating"),
        ((F.col("_s") + damping * m) / (F.col("n_ratings") + damping)).alias("score"),
    )
    order = [F.desc("score"), F.desc("n_ratings"), F.asc("item_id")]
    top = scored.orderBy(*order).limit(n)
    return (
        top.join(movies.select("item_id", "title"), "item_id", "left")
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        .select("rank", "item_id", "title", "n_ratings", "mean_rating", "score")
    )


def genre_rating_stats(ratings: DataFrame, movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Ratings, rated movies and mean rating per genre, all genres listed."""
    per_item = rated(ratings).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")
    )
    joined = per_item.join(movie_genres(movies, genres), "item_id")
    per_genre = joined.groupBy("genre_id").agg(
        F.sum("_n").alias("ratings"),
        F.count(F.lit(1)).alias("movies_rated"),
        F.sum("_s").alias("_s"),
    )
    return genres.join(per_genre, "genre_id", "left").select(
        "genre",
        "genre_id",
        F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
        F.coalesce("movies_rated", F.lit(0)).cast("bigint").alias("movies_rated"),
        (F.col("_s") / F.col("ratings")).alias("mean_rating"),
    )


def _per_user(ratings: DataFrame) -> DataFrame:
    return rated(ratings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s")
    )


def norm_occupation(c: Column) -> Column:
    return F.lower(trimmed(c))


def occupation_rating_stats(ratings: DataFrame, raters: DataFrame) -> DataFrame:
    occ = raters.select("user_id", norm_occupation(F.col("occupation")).alias("occupation"))
    joined = _per_user(ratings).join(occ, "user_id", "left")
    return joined.groupBy("occupation").agg(
        F.count(F.lit(1)).alias("raters"),
        F.sum("_n").alias("ratings"),
        (F.sum("_s") / F.sum("_n")).alias("mean_rating"),
    )


def age_gender_cube(ratings: DataFrame, raters: DataFrame) -> DataFrame:
    """Counts and means by age band and gender with every subtotal."""
    people = raters.select(
        "user_id",
        (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"),
        F.upper(trimmed(F.col("gender"))).alias("gender"),
    )
    joined = _per_user(ratings).join(people, "user_id")
    cubed = joined.cube("age_band", "gender").agg(
        F.sum("_n").alias("ratings"),
        F.count(F.lit(1)).alias("raters"),
        F.sum("_s").alias("_s"),
        F.grouping("age_band").alias("_ga"),
        F.grouping("gender").alias("_gg"),
    )
    return cubed.select(
        "age_band",
        "gender",
        (F.col("_ga") == 0).alias("by_age"),
        (F.col("_gg") == 0).alias("by_gender"),
        F.col("ratings").cast("bigint").alias("ratings"),
        "raters",
        (F.col("_s") / F.col("ratings")).alias("mean_rating"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("count"))
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy()))


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """Current rating per (user, movie): greatest ts (null lowest), ties to
    the greatest pos, with the number of versions.  The winner is a max over
    a struct, so it combines partially before the shuffle."""
    key = F.struct(
        F.col("ts").isNotNull().alias("has_ts"), F.col("ts").alias("t"), F.col("pos").alias("p"),
        F.col("rating").alias("r"),
    )
    w = ratings.groupBy("user_id", "item_id").agg(
        F.max(key).alias("_w"), F.count(F.lit(1)).alias("versions")
    )
    return w.select(
        "user_id",
        "item_id",
        F.col("_w.p").alias("pos"),
        F.col("_w.r").alias("rating"),
        F.col("_w.t").alias("ts"),
        "versions",
    )


def user_activity_profile(ratings: DataFrame, raters: DataFrame) -> DataFrame:
    per = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("item_id").alias("items"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.avg("rating").alias("mean_rating"),
    )
    known = raters.select("user_id", F.lit(True).alias("known"))
    return per.join(known, "user_id", "left").withColumn(
        "known", F.coalesce("known", F.lit(False))
    )


def orphan_ratings(ratings: DataFrame, raters: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings whose user or movie is missing.  The missing keys are found on
    distinct ids first; only those (normally few) keys meet the ratings."""
    users = ratings.select("user_id").distinct()
    items = ratings.select("item_id").distinct()
    lost_users = users.join(raters.select("user_id"), "user_id", "left_anti").withColumn(
        "missing_user", F.lit(True)
    )
    lost_items = items.join(movies.select("item_id"), "item_id", "left_anti").withColumn(
        "missing_item", F.lit(True)
    )
    flagged = (
        ratings.select("pos", "user_id", "item_id")
        .join(lost_users, "user_id", "left")
        .join(lost_items, "item_id", "left")
    )
    return flagged.select(
        "pos",
        "user_id",
        "item_id",
        F.coalesce("missing_user", F.lit(False)).alias("missing_user"),
        F.coalesce("missing_item", F.lit(False)).alias("missing_item"),
    ).where(F.col("missing_user") | F.col("missing_item"))


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    referenced = ratings.select("item_id").distinct()
    return movies.join(referenced, "item_id", "left_anti").select("item_id", "title")


def duplicate_titles(movies: DataFrame) -> DataFrame:
    """Titles held by two or more movies, compared after NFC normalisation,
    trimming, white-space collapsing and lower-casing."""
    keyed = movies.select("item_id", title_key(F.col("title")).alias("title_key"))
    return (
        keyed.groupBy("title_key")
        .agg(F.count(F.lit(1)).alias("movies"), F.sort_array(F.collect_list("item_id")).alias("item_ids"))
        .where(F.col("movies") >= 2)
    )


def release_year_genre_counts(movies: DataFrame, genres: DataFrame) -> DataFrame:
    year = F.substring(F.col("release_date"), -4, 4).try_cast("int")
    years = movies.select("item_id", year.alias("year"))
    return (
        movie_genres(movies, genres)
        .join(years, "item_id")
        .groupBy("year", "genre_id", "genre")
        .agg(F.count(F.lit(1)).alias("movies"))
    )


def user_genre_preferences(ratings: DataFrame, movies: DataFrame, genres: DataFrame) -> DataFrame:
    """Each user's genre with the most ratings of 4 or 5 (ties to the lower
    genre id).  Ratings are first reduced to (user, movie) counts."""
    pairs = rated(ratings).groupBy("user_id", "item_id").agg(
        F.count_if(F.col("rating") >= 4).alias("_liked"), F.count(F.lit(1)).alias("_rated")
    )
    per = (
        pairs.join(movie_genres(movies, genres), "item_id")
        .groupBy("user_id", "genre_id", "genre")
        .agg(F.sum("_liked").alias("liked"), F.sum("_rated").alias("rated"))
    )
    best = per.groupBy("user_id").agg(
        F.max(F.struct(F.col("liked"), (-F.col("genre_id")).alias("ng"), "genre", "rated")).alias("_b")
    )
    return best.select(
        "user_id",
        F.col("_b.genre").alias("genre"),
        (-F.col("_b.ng")).cast("int").alias("genre_id"),
        F.col("_b.liked").cast("bigint").alias("liked"),
        F.col("_b.rated").cast("bigint").alias("rated"),
    ).where(F.col("liked") > 0)


def popular_movies_by_occupation(ratings: DataFrame, raters: DataFrame, movies: DataFrame,
                                 n: int = 3) -> DataFrame:
    pairs = ratings.select("user_id", "item_id").distinct()
    occ = raters.select("user_id", norm_occupation(F.col("occupation")).alias("occupation"))
    counts = pairs.join(occ, "user_id").groupBy("occupation", "item_id").agg(
        F.count(F.lit(1)).alias("raters")
    )
    top = top_k_per_group(
        counts, ["occupation"], [F.desc("raters"), F.asc("item_id")], n, spread_by="item_id"
    )
    return top.join(movies.select("item_id", "title"), "item_id", "left").select(
        "occupation", "rank", "item_id", "title", "raters"
    )


def rater_profile_clean(raters: DataFrame, occupations: DataFrame) -> DataFrame:
    gender = F.upper(trimmed(F.col("gender")))
    occ = norm_occupation(F.col("occupation"))
    known = occupations.select(F.col("occupation").alias("_known"))
    zip5 = F.substring("zip", 1, 5)
    cleaned = raters.select(
        "user_id",
        "age",
        F.when(gender.isin("M", "F"), gender).alias("gender"),
        occ.alias("_occ"),
        F.when(zip5.rlike(r"\A[0-9]{5}\z"), zip5).alias("zip5"),
        F.col("zip").alias("zip_raw"),
    )
    return cleaned.join(known, cleaned["_occ"] == known["_known"], "left").select(
        "user_id", "age", "gender", F.col("_known").alias("occupation"), "zip5", "zip_raw"
    )


def ratings_by_month(ratings: DataFrame) -> DataFrame:
    timed = ratings.where(F.col("ts").isNotNull())
    month = utc_month(F.col("ts"))
    per = timed.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("raters"),
        F.avg("rating").alias("mean_rating"),
    )
    first = (
        timed.groupBy("user_id")
        .agg(F.min("ts").alias("_first"))
        .groupBy(utc_month(F.col("_first")).alias("month"))
        .agg(F.count(F.lit(1)).alias("new_raters"))
    )
    return per.join(first, "month", "left").select(
        "month",
        "ratings",
        "raters",
        F.coalesce("new_raters", F.lit(0)).cast("bigint").alias("new_raters"),
        "mean_rating",
    )


def rater_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Of the users whose first rating fell in a month, how many rated in each
    later month (UTC calendar months); rows without ``ts`` are left out.

    The log is reduced to each user's set of active months before anything
    else, so very active users cost no more than others.
    """
    day = utc_day(F.col("ts"))
    months = ratings.where("ts is not null").groupBy("user_id").agg(F.collect_set(F.year(day) * 12 + F.month(day) - 1).alias("months"))
    first = F.array_min("months")
    active = months.select(first.alias("first"), F.explode("months").alias("month")).groupBy("first", "month").agg(F.count("*").alias("active"))
    size = F.max(F.when(F.col("first") == F.col("month"), F.col("active"))).over(Window.partitionBy("first"))
    return active.withColumn("cohort_size", size).select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
        (F.col("month") - F.col("first")).alias("months_since"), "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


def user_rating_zscores(ratings: DataFrame) -> DataFrame:
    """Each rating against its user's mean and sample deviation.  Per-user
    statistics are one row per user and are joined back, instead of a
    window that would sort a very active user's rows in one task."""
    r = rated(ratings)
    stats = r.groupBy("user_id").agg(
        F.avg("rating").alias("_m"), F.stddev_samp("rating").alias("_sd")
    )
    return r.join(stats, "user_id").select(
        "pos",
        "user_id",
        "rating",
        F.when(F.col("_sd") > 0, (F.col("rating") - F.col("_m")) / F.col("_sd")).alias("z"),
    )


def approx_distinct_raters(ratings: DataFrame, log_size: int = 12) -> DataFrame:
    """Estimate of distinct raters per movie from a sketch of at most
    ``2**log_size`` buckets, which is near exact for movies with few raters."""
    return ratings.groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log_size)).cast("double").alias("est_raters")
    )


def heavy_hitter_movies(ratings: DataFrame, share: float = 0.001, counters: int = 65_536) -> DataFrame:
    """Movies drawing at least ``share`` of all rows, in one pass that keeps at
    most ``counters`` counters however many movies there are."""
    most = int(2 / share)
    found = ratings.agg(F.expr(f"approx_top_k(item_id, {most}, {counters})").alias("top"), F.count(F.lit(1)).alias("n"))
    return found.select("n", F.explode("top").alias("t")).where(F.col("t.count") >= F.col("n") * share).select(
        F.col("t.item").alias("item_id"), F.col("t.count").cast("double").alias("est_count")
    )


def sessionize(events: DataFrame, key: str = "user_id", ts: str = "ts", gap: int = 1800,
               bucket: int = 1 << 20) -> DataFrame:
    """Adds ``session_start``: runs of events per key in which each event is
    at most ``gap`` seconds after the previous one.

    Events are cut into (key, time bucket) pieces so one busy key spreads
    over many tasks.  An event belongs to the latest start in its piece; if
    there is none yet, to the latest one before, which comes from a table of
    one row per piece.  The first event of a piece is a start if the piece before
    ends too long ago.
    """
    piece = Window.partitionBy(key, "_b").orderBy(ts)
    since = F.col(ts) - F.lag(ts).over(piece)
    d = events.where(F.col(ts).isNotNull()).withColumn("_b", F.floor(F.col(ts) / bucket)).withColumn("_since", since)
    d = d.withColumn("_start", F.max(F.when(F.col("_since") > gap, F.col(ts))).over(piece)).drop("_since")

    by_piece = Window.partitionBy(key).orderBy("_b")
    pieces = d.groupBy(key, "_b").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.max("_start").alias("_latest"))
    continues = F.coalesce(F.col("_first") - F.lag("_last").over(by_piece) <= gap, F.lit(False))
    pieces = pieces.withColumn("_opened", F.when(~continues, F.col("_first")))
    earlier = F.max("_latest").over(by_piece.rowsBetween(Window.unboundedPreceding, -1))
    carried = pieces.select(key, "_b", F.greatest(F.max("_opened").over(by_piece), earlier).alias("_carried"))
    return (
        d.join(carried, [key, "_b"])
        .withColumn("session_start", F.coalesce("_start", "_carried"))
        .drop("_b", "_start", "_carried")
    )


def rating_sessions(ratings: DataFrame, gap: int = 1800) -> DataFrame:
    s = sessionize(ratings.select("user_id", "item_id", "ts"), "user_id", "ts", gap)
    return s.groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("item_id").alias("items"),
    ).select("user_id", "session_start", "session_end", "ratings", "items")
