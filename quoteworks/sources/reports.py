"""Report sink: ``key<TAB>value`` text lines without header or quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import field_text
from ..operators.market import sort_by_key
from .ratings_text import read_lines_with_positions


def report_lines(df: DataFrame, key: str, value: str, order: list[Column] | None = None) -> DataFrame:
    """One ``value`` text column per row, ordered by ``order`` (default: the
    key's bytes ascending; ``[]`` keeps the order of ``df``).  Nulls become
    empty text, so a null never drops its tab the way ``concat_ws`` alone would."""
    ordered = sort_by_key(df, key) if order is None else df.orderBy(*order) if order else df
    return ordered.select(
        F.concat(field_text(F.col(key)), F.lit("\t"), field_text(F.col(value))).alias("value")
    )


def write_report(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    mode: str = "errorifexists",
    order: list[Column] | None = None,
    single_file: bool = False,
) -> None:
    """Write the report folder.  An existing folder is an error unless
    ``mode="overwrite"``.  The sort is a parallel range sort; part files in
    name order hold the lines in report order.  ``single_file`` merges into
    one part file and is meant for small reports only."""
    lines = report_lines(df, key, value, order)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode(mode).text(path)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a report folder: ``line_no`` (from 1, over all part files),
    ``key`` and ``value``, the text before and after the first tab."""
    parts = F.split("value", "\t", 2)
    return read_lines_with_positions(spark, [path]).select(
        F.col("line_pos").alias("line_no"), parts[0].alias("key"), parts[1].alias("value"))
