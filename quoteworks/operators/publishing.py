"""Data sets made for publication: rater profiles in which nobody stands out and
a clean, renumbered set of ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import trimmed
from ..session import cut_lineage, stored
from .positions import number_rows
from .ratings import latest_rating_per_pair, rater_profile_clean

PROFILE_COLUMNS = ["age_from", "age_to", "gender", "occupation", "zip_prefix"]


def _profile(*values) -> Column:
    """The published columns of a profile; what is not given is null."""
    kinds = ["bigint", "bigint", "string", "string", "string"]
    given = [*values, *[F.lit(None)] * (len(kinds) - len(values))]
    return F.struct(*[v.cast(kind).alias(name) for v, kind, name in zip(given, kinds, PROFILE_COLUMNS)])


def anonymised_profiles(raters: DataFrame, occupations: DataFrame, least: int = 5) -> DataFrame:
    """Rater profiles, each coarsened until at least ``least`` raters share it.

    From level to level a profile keeps less: age, gender, occupation and three digits
    of the zip; the decade of the age and one digit; no digit; no occupation; nothing.
    At each level those raters are released whose profile is shared by enough raters
    not released before.  Null is a value like any other.  Fewer than ``least``
    raters can be left at the end, who are withheld.  Repeated rows of a ``user_id`` are one rater.

    Raters alike at one level are alike at all later ones, so levels are
    counted over distinct profiles, which do not grow with the number of raters.
    """
    decade = F.floor(F.col("age") / 10) * 10
    levels = [
        _profile(F.col("age"), F.col("age"), F.col("gender"), F.col("occupation"), F.substring("zip5", 1, 3)),
        _profile(decade, decade + 9, F.col("gender"), F.col("occupation"), F.substring("zip5", 1, 1)),
        _profile(decade, decade + 9, F.col("gender"), F.col("occupation")),
        _profile(decade, decade + 9, F.col("gender")),
        _profile(),
    ]
    people = rater_profile_clean(raters, occupations).groupBy("user_id").agg(
        F.min(F.struct("age", "gender", "occupation", "zip5")).alias("rater")).select("user_id", "rater.*")
    people = people.select("user_id", F.array(*levels).alias("profiles"))
    distinct = cut_lineage(people.groupBy("profiles").agg(F.count("*").alias("raters")))

    left, release = distinct, distinct.select("profiles")
    for level in range(len(levels)):
        # the profiles still left, merged where they are alike at this level
        left = left.groupBy(F.col("profiles")[level].alias("profile")).agg(
            F.any_value("profiles").alias("profiles"), F.sum("raters").alias("raters"))
        enough = left.where(F.col("raters") >= least).select("profile", F.lit(level + 1).alias(f"level_{level}"))
        release = release.withColumn("profile", F.col("profiles")[level]).join(enough, "profile", "left").drop("profile")
        left = left.where(F.col("raters") < least)
    first = F.coalesce(*[f"level_{level}" for level in range(len(levels))])
    release = release.select("profiles", first.alias("level")).where("level is not null")
    return people.join(release, "profiles").select("user_id", "level", F.col("profiles")[F.col("level") - 1].alias("profile")).select(
        "user_id", "level", "profile.*")


def research_set(ratings: DataFrame, raters: DataFrame, movies: DataFrame, least: int = 20, seed: int = 1) -> DataFrame:
    """Current ratings of listed movies by users with a complete profile and at
    least ``least`` such ratings, under new ids and in random order.

    A profile is complete if age, gender, occupation and zip are all filled.  New user and
    movie ids count up from 1 in the order of the old ones, which are kept as
    ``source_user_id`` and ``source_item_id``.  ``line_no`` orders the lines by a seeded
    hash of the new ids: lost tasks are repeated alike, and nothing can be read from it.
    """
    filled = F.col("age").isNotNull()
    for name in ("gender", "occupation", "zip"):
        filled = filled & (trimmed(F.col(name)) != "")
    current = latest_rating_per_pair(ratings).where("rating is not null and ts is not null").select("user_id", "item_id", "rating", "ts")
    current = stored(current.join(movies, "item_id", "left_semi"))
    # profiles are looked up once for each user, not for each rating
    active = current.groupBy("user_id").agg(F.count("*").alias("rows")).where(F.col("rows") >= least)
    users = active.join(raters.where(filled), "user_id", "left_semi").select("user_id")
    kept = current.join(number_rows(users, ["user_id"], name="new_user"), "user_id")
    items = number_rows(kept.select("item_id").distinct(), ["item_id"], name="new_item")
    renumbered = kept.join(items, "item_id").select(
        F.col("new_user").alias("user_id"), F.col("new_item").alias("item_id"), "rating", "ts",
        F.col("user_id").alias("source_user_id"), F.col("item_id").alias("source_item_id"))
    shuffled = number_rows(renumbered, [F.xxhash64(F.lit(seed), "user_id", "item_id"), "user_id", "item_id"], name="line_no")
    return shuffled.select("line_no", *renumbered.columns)
