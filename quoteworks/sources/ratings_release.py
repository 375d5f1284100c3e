"""The ratings data set as a release of six plain texts.

``u.data`` holds the log, ``u.user`` the raters, ``u.item`` the movies, ``u.genre`` and
``u.occupation`` the fixed lists and ``u.info`` the numbers of users, items and
ratings.  None has a header or quotes.  The log is separated by tabs, all others
by bars; empty text stands for null.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from ..functions.parsing import parse_long
from ..functions.text import field_text
from ..schemas import RATING_FIELDS
from .ratings_text import read_lines_with_positions

#: Flag columns of a movie, in the order of their genre ids.
GENRES = [
    "unknown", "action", "adventure", "animation", "family", "comedy", "crime", "documentary", "drama", "fantasy",
    "noir", "horror", "musical", "mystery", "romance", "scifi", "thriller", "war", "western"]

#: Columns of each text.
TEXTS = {
    "u.data": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RATING_FIELDS),
    "u.user": "user_id bigint, age int, gender string, occupation string, zip string",
    "u.item": "item_id bigint, title string, release_date string, video_release_date string, url string, " + ", ".join(f"{g} int" for g in GENRES),
    "u.genre": "genre string, genre_id int",
    "u.occupation": "occupation string",
}
#: Rows that u.info counts, and the text that holds them.
COUNTED = {"users": "u.user", "items": "u.item", "ratings": "u.data"}


def _separator(name: str) -> str:
    return "\t" if name == "u.data" else "|"


def _line(name: str) -> Column:
    fields = []
    for field in StructType.fromDDL(TEXTS[name]):
        text = field_text(F.col(field.name))
        fields.append(F.translate(text, "\t\r\n|", "    ") if isinstance(field.dataType, StringType) else text)
    return F.concat_ws(_separator(name), *fields)


def write_release(path: str, ratings: DataFrame, raters: DataFrame, movies: DataFrame, genres: DataFrame, occupations: DataFrame) -> None:
    """Write each text to a new folder under ``path``, sorted by its ids: one line
    for each row, in which tabs, line ends and bars inside text become spaces."""
    ordered = {
        "u.data": ratings.orderBy("pos"), "u.user": raters.orderBy("user_id"), "u.item": movies.orderBy("item_id"),
        "u.genre": genres.orderBy("genre_id", "genre"), "u.occupation": occupations.orderBy("occupation")}
    for name, table in ordered.items():
        table.select(_line(name).alias("value")).write.text(os.path.join(path, name))
    counts = [f"{ordered[text].count()} {what}" for what, text in COUNTED.items()]
    ratings.sparkSession.createDataFrame([(line,) for line in counts], "value string").coalesce(1).write.text(os.path.join(path, "u.info"))


def write_research_set(path: str, lines: DataFrame, raters: DataFrame, movies: DataFrame) -> None:
    """Write a renumbered set of ratings as ``u.data``, in the order of ``line_no``,
    with its raters as ``u.user`` and its movies as ``u.item``, under their new ids."""
    lines.sortWithinPartitions("line_no").select(_line("u.data").alias("value")).write.text(os.path.join(path, "u.data"))
    for name, table, key in (("u.user", raters, "user_id"), ("u.item", movies, "item_id")):
        ids = lines.select(key, F.col(f"source_{key}").alias("source")).distinct()
        renamed = table.dropDuplicates([key]).withColumnRenamed(key, "source").join(ids, "source").orderBy(key)
        renamed.select(_line(name).alias("value")).write.text(os.path.join(path, name))


def _typed(name: str, field: Column, kind: DataType, line: Column) -> Column:
    """A field by its type; empty is null, and what does not parse is an error."""
    if isinstance(kind, StringType):
        return F.when(field != "", field)
    value = parse_long(field).try_cast(kind)
    return F.when(field != "", F.coalesce(value, F.raise_error(F.concat(line, F.lit(": bad number in "), F.lit(name))).cast(kind)))


def read_text(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One text of the release with its ``line_no`` and typed columns.

    A blank line, a wrong number of fields or an unparsable number is an error
    that names the text and the line.
    """
    fields = StructType.fromDDL(TEXTS[name])
    parts = F.split("value", r"\t" if name == "u.data" else r"\|")
    line = F.concat(F.lit(f"{name}, line "), F.col("line_pos"))
    problem = F.when(F.col("value") == "", ": blank line").when(F.size(parts) != len(fields), ": wrong number of fields")
    checked = F.when(problem.isNotNull(), F.raise_error(F.concat(line, problem)).cast("array<string>")).otherwise(parts)
    lines = read_lines_with_positions(spark, [os.path.join(path, name)]).withColumn("parts", checked)
    return lines.select(
        F.col("line_pos").alias("line_no"), *[_typed(f.name, F.get("parts", F.lit(i)), f.dataType, line).alias(f.name) for i, f in enumerate(fields)])


def check_release(spark: SparkSession, path: str) -> dict[str, int]:
    """Read every field of every text and compare the numbers of rows with
    u.info.  Returns the number of rows of each text; raises if anything is wrong."""
    rows = {}
    for name in TEXTS:
        table = read_text(spark, path, name)
        # a digest of all columns makes Spark parse every field
        rows[name] = table.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()[0]
    info = [r.value for r in read_lines_with_positions(spark, [os.path.join(path, "u.info")]).orderBy("line_pos").select("value").limit(4).collect()]
    expected = [f"{rows[text]} {what}" for what, text in COUNTED.items()]
    if info != expected:
        raise ValueError(f"u.info says {info}, but the texts hold {expected}")
    return rows


def read_release_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines of the six texts: ``file``, ``line_no`` and ``line``."""
    found = None
    for name in [*TEXTS, "u.info"]:
        lines = read_lines_with_positions(spark, [os.path.join(path, name)]).select(
            F.lit(name).alias("file"), F.col("line_pos").alias("line_no"), F.col("value").alias("line"))
        found = lines if found is None else found.union(lines)
    return found
