"""Tab-separated rating logs: writing them and reading them back with each
line's global position across files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.parsing import TRAILING_CR

from ..functions.text import field_text
from ..schemas import RATING_FIELDS

RATING_FIELD_NAMES = [f.name for f in RATING_FIELDS.fields]


def rating_line() -> Column:
    """``user<TAB>item<TAB>rating<TAB>ts`` with nulls as empty text."""
    return F.concat_ws("\t", *[field_text(F.col(c)) for c in RATING_FIELD_NAMES])


def write_ratings_text(df: DataFrame, path: str, files: int = 3,
                       mode: str = "errorifexists") -> None:
    """Write the log in ascending ``pos`` over ``files`` range-partitioned
    part files, so file-name order is log order."""
    (
        df.repartitionByRange(files, "pos")
        .sortWithinPartitions("pos")
        .select(rating_line().alias("value"))
        .write.mode(mode)
        .text(path)
    )


def read_lines_with_positions(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(line_pos, value) for every line of ``paths``: the 1-based position
    counting argument after argument, file after file in name order and line
    after line within a file.

    Each row keeps its file, block start and a monotonically increasing id
    from the scan.  A small table with one row per file block holds the
    block's line count and first id; a running sum over it gives each block's
    offset, which is joined back.  No step gathers lines into one task.
    """
    parts = []
    for i, p in enumerate(paths):
        parts.append(
            spark.read.text(p).select(
                "value",
                F.lit(i).alias("_arg"),
                F.col("_metadata.file_path").alias("_file"),
                F.col("_metadata.file_block_start").alias("_blk"),
            )
        )
    lines = parts[0]
    for extra in parts[1:]:
        lines = lines.unionByName(extra)
    lines = lines.withColumn("_mid", F.monotonically_increasing_id())
    blocks = lines.groupBy("_arg", "_file", "_blk").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.orderBy("_arg", "_file", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_arg", "_file", "_blk", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    return lines.join(offsets, ["_arg", "_file", "_blk"]).select(
        (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("bigint").alias("line_pos"),
        "value",
    )


def parse_rating_lines(lines: DataFrame, pos_name: str = "pos") -> DataFrame:
    """Split each line at tabs into the four typed rating fields (empty text
    is null; any other bad value raises under ANSI mode, and so does a blank
    line or one with fewer fields)."""
    value = F.regexp_replace("value", TRAILING_CR, "")
    parts = F.split(value, "\t")
    cols = []
    for i, f in enumerate(RATING_FIELDS.fields):
        raw = F.when(F.size(parts) >= len(RATING_FIELDS.fields), F.get(parts, i)).otherwise(
            F.raise_error(F.concat(F.lit("rating line with too few fields: "), "value")).cast("string"))
        cols.append(F.when(raw != "", raw.cast(f.dataType)).alias(f.name))
    return lines.select(F.col("line_pos").alias(pos_name), *cols)


def read_ratings(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """(pos, user_id, item_id, rating, ts) from tab-separated rating files,
    ``pos`` being the line's position over all files in argument order."""
    return parse_rating_lines(read_lines_with_positions(spark, paths))
