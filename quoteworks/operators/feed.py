"""Landed quote feed: strict line parsing, quarantine, upsert and quality.

A landed line is the nine quote fields separated by tabs.  One trailing
carriage return is dropped; nothing is trimmed or unquoted.  A line is
accepted when it has at least eight fields, the four prices and an optional
ninth field parse as doubles and the volume as a 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import is_iso_form, iso_calendar_date
from ..functions.parsing import drop_trailing_cr, is_double_text, is_long_text, parse_double, parse_long
from ..schemas import QUOTE_COLUMNS

ACCEPTED_COLUMNS = ["file_name", "line_no"] + QUOTE_COLUMNS


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds the split ``_f`` fields and ``reason`` (null when accepted):
    ``blank``, ``too_few_fields`` or ``bad_number``."""
    fields = F.split(drop_trailing_cr(F.col("line")), "\t", -1)

    def field(i):
        return F.get(F.col("_f"), i)

    numbers = (
        is_double_text(field(3))
        & is_double_text(field(4))
        & is_double_text(field(5))
        & is_double_text(field(6))
        & is_long_text(field(7))
        & ((F.col("_n") < 9) | is_double_text(field(8)))
    )
    reason = (
        F.when((F.col("_n") == 1) & (field(0) == ""), "blank")
        .when(F.col("_n") < 8, "too_few_fields")
        .when(~F.coalesce(numbers, F.lit(False)), "bad_number")
    )
    # exploded, since a filter on a plain column would split the line anew for every field it tests
    return (
        lines.select("*", F.explode(F.array(fields)).alias("_f"))
        .withColumn("_n", F.size("_f"))
        .withColumn("reason", reason)
    )


def _typed(classified: DataFrame, *extra, double=parse_double, long=parse_long) -> DataFrame:
    def field(i):
        return F.get(F.col("_f"), i)

    return classified.select(
        "file_name",
        "line_no",
        field(0).alias("exchange"),
        field(1).alias("symbol"),
        field(2).alias("date"),
        double(field(3)).alias("open"),
        double(field(4)).alias("high"),
        double(field(5)).alias("low"),
        double(field(6)).alias("close"),
        long(field(7)).alias("volume"),
        F.when(F.col("_n") >= 9, double(field(8))).alias("adj_close"),
        *extra,
    )


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every line once, parsed: the typed quote columns (null where a field
    does not parse), ``reason``, ``outcome`` (``accepted`` or ``rejected``)
    and the raw ``line``, kept for rejected lines only."""
    c = classify_lines(lines)
    return _typed(
        c,
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        F.col("reason"),
        F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("outcome"),
    )


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Typed quote rows, with file and line, of every accepted line."""
    accepted = classify_lines(lines).where(F.col("reason").isNull())
    # their numbers have passed the strict forms, so a cast is enough
    return _typed(accepted, double=lambda f: f.try_cast("double"), long=lambda f: f.try_cast("bigint"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every line that is not accepted, exactly as stored, with its reason."""
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def current_quotes(accepted: DataFrame) -> DataFrame:
    """One row per raw (exchange, symbol, date): the line from the greatest
    file name, then the greatest line number.  The winner is a max over a
    struct, so it is associative: merging in any batch sizes, or merging a
    file twice, gives the same table."""
    key = ["exchange", "symbol", "date"]
    rest = [c for c in ACCEPTED_COLUMNS if c not in key]
    win = F.max(F.struct(*[F.col(c) for c in ["file_name", "line_no"] + rest[2:]])).alias("_w")
    return accepted.groupBy(*key).agg(win).select(
        *key, *[F.col(f"_w.{c}").alias(c) for c in QUOTE_COLUMNS if c not in key],
        F.col("_w.file_name").alias("file_name"), F.col("_w.line_no").alias("line_no"),
    )


KEY = ["exchange", "symbol", "date"]
VERSION_COLUMNS = [*QUOTE_COLUMNS[:3], "version", *QUOTE_COLUMNS[3:], "valid_from", "valid_to"]


def quote_versions(accepted: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """The versions that accepted lines open for each raw (exchange, symbol, date).

    Files count in the order of their names, and of a key's lines in one file the
    last one.  It opens a version if the key has none or any other quote column
    changed, where null equals null and NaN equals NaN.  ``valid_from`` is the
    file that opened a version and ``valid_to`` the one that opened the next, null
    while there is none.  ``latest`` holds the open versions of earlier files and
    is returned with the new ones, closed where they end.

    Lines are first reduced to one per key and file, so that a quote sent
    again and again is no burden.
    """
    values = [c for c in QUOTE_COLUMNS if c not in KEY]
    sent = accepted.groupBy(*KEY, F.col("file_name").alias("valid_from")).agg(
        F.max_by(F.struct(*values), "line_no").alias("quote")).withColumn("version", F.lit(None).cast("bigint"))
    if latest is not None:
        sent = sent.unionByName(latest.select(*KEY, "valid_from", F.struct(*values).alias("quote"), "version"))
    by_file = Window.partitionBy(*KEY).orderBy("valid_from")
    before = F.lag(F.struct("quote")).over(by_file)
    opened = sent.withColumn("before", before).where(F.col("before").isNull() | ~F.col("quote").eqNullSafe(F.col("before.quote")))
    # the open version, if any, comes first and has a number that the others go on from
    number = F.coalesce(F.first("version").over(by_file), F.lit(1)) + F.row_number().over(by_file) - 1
    return opened.select(
        *KEY, number.cast("bigint").alias("version"), *[F.col("quote")[c].alias(c) for c in values],
        "valid_from", F.lead("valid_from").over(by_file).alias("valid_to"))


def arrival_day(file_name):
    """The ``<day>`` folder of ``feed/<day>/<name>.tsv``."""
    return F.get(F.split(file_name, "/"), 1)


def feed_quality(lines: DataFrame) -> DataFrame:
    """Per arrival day: files, lines, accepted, rejected and late lines
    (accepted, dated ``yyyy-MM-dd`` and earlier than the arrival day)."""
    c = classify_lines(lines)
    day = arrival_day(F.col("file_name"))
    date = F.get(F.col("_f"), 2)
    ok = F.col("reason").isNull()
    late = ok & is_iso_form(date) & (date < day)
    return c.groupBy(day.alias("arrival_day")).agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(ok).alias("accepted"),
        F.count_if(~ok).alias("rejected"),
        F.count_if(late).alias("late"),
    )


def monthly_restatements(lines: DataFrame) -> DataFrame:
    """Each raw symbol's quotes, volume and traded value of a month as first
    reported, from the files that arrived by its last day, and as they are now.

    Both reports take the current quote of each (exchange, symbol, date) among
    their files.  ``restated_keys`` counts those that are new or have another close or
    volume in the final report.  Lines without a valid ``yyyy-MM-dd`` date are
    left out, and a NaN close adds nothing to the value.

    One grouping by quote finds the latest line of both reports, so the feed is read
    once and a symbol with very many lines is spread over its dates.
    """
    day = iso_calendar_date(F.col("date"))
    sent = F.struct("file_name", "line_no", "close", "volume")
    in_time = arrival_day(F.col("file_name")) <= F.last_day(day).cast("string")
    quotes = accepted_lines(lines).where(day.isNotNull()).groupBy(*KEY).agg(
        F.max(F.when(in_time, sent)).alias("first"), F.max(sent).alias("final"))

    def figures(report: str) -> list:
        close, volume = F.col(f"{report}.close"), F.col(f"{report}.volume")
        value = F.when(~F.isnan(close), close * volume)
        return [F.count(report).alias(f"{report}_keys"), F.coalesce(F.sum(volume), F.lit(0)).alias(f"{report}_volume"),
                F.coalesce(F.sum(value), F.lit(0.0)).alias(f"{report}_value")]

    same = F.col("first.close").eqNullSafe(F.col("final.close")) & F.col("first.volume").eqNullSafe(F.col("final.volume"))
    return quotes.groupBy("symbol", F.substring("date", 1, 7).alias("month")).agg(
        *figures("first"), *figures("final"), F.count_if(~same).alias("restated_keys"))
