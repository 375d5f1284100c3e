"""Tab-separated quote files: headerless lines of nine positional fields.

Spark's CSV reader is not used: it skips blank lines, turns short rows and
empty numbers into nulls and strips quotes.  Lines are read as text and
split.  A missing field or bad number is an error that shows the line, but only in fields a
query actually uses, because column pruning drops the other casts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.parsing import TRAILING_CR
from ..schemas import QUOTE_SCHEMA, VOLUME_TOTALS_SCHEMA


def read_quotes(spark: SparkSession, path: str, all_fields: bool = False) -> DataFrame:
    """Typed quotes from headerless tab-separated text at ``path``.

    A missing field or bad number in a column the query reads is an error,
    whatever the session's ANSI setting; extra fields are ignored.  An eight-field
    line has a null ``adj_close``, or with ``all_fields`` lacks it like any other.
    """
    # Drop one trailing carriage return so CRLF files read like LF files.
    parts = F.split(F.regexp_replace("value", TRAILING_CR, ""), "\t")

    def wrong(name: str) -> Column:
        return F.raise_error(F.concat(F.lit(f"quote line without a valid {name}: "), F.substring("value", 1, 200)))

    cols = []
    for i, field in enumerate(QUOTE_SCHEMA.fields):
        value = F.coalesce(F.get(parts, i).try_cast(field.dataType), wrong(field.name).cast(field.dataType))
        if field.name == "adj_close" and not all_fields:
            value = F.when(F.size(parts) > i, value)
        cols.append(value.alias(field.name))
    return spark.read.text(path).select(*cols)


def write_quotes(quotes: DataFrame, path: str) -> None:
    """Write quotes as text that :func:`read_quotes` reads, one line per row.

    Text has no nulls: null text is written as empty, a null price as ``NaN`` and
    a null volume as 0.  Tabs and line ends inside text become spaces."""
    fields = []
    for field in QUOTE_SCHEMA.fields:
        value = F.col(field.name).cast("string")
        if isinstance(field.dataType, StringType):
            value = F.translate(value, "\t\r\n", "   ")
        empty = {"string": "", "double": "NaN", "bigint": "0"}[field.dataType.simpleString()]
        fields.append(F.coalesce(value, F.lit(empty)))
    quotes.select(F.concat_ws("\t", *fields).alias("value")).write.text(path)


def read_volume_totals(spark: SparkSession, path: str) -> DataFrame:
    """A saved ``symbol<TAB>total`` report with a fixed two-column schema.

    Each line is split at its first tab; empty total text reads as null, and
    a null symbol, written as empty text, returns as the empty string.
    """
    parts = F.split(F.regexp_replace("value", TRAILING_CR, ""), "\t", 2)
    total = parts[1]
    return spark.read.text(path).select(
        parts[0].alias("symbol"), F.when(total != "", total.cast("bigint")).alias("total_volume"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in VOLUME_TOTALS_SCHEMA.fields])


def quotes_from_table(spark: SparkSession, path: str) -> DataFrame:
    """Typed quotes from a Parquet dataset with the nine quote columns."""
    return spark.read.parquet(path).select(
        *[F.col(f.name).cast(f.dataType) for f in QUOTE_SCHEMA.fields]
    )


def read_quote_input(spark: SparkSession, path: str) -> DataFrame:
    """Quotes from Parquet when the path ends in ``.parquet``, else from text."""
    if path.rstrip("/").endswith(".parquet"):
        return quotes_from_table(spark, path)
    return read_quotes(spark, path)
