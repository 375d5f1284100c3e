"""Allow and block lists for URLs.

A rule is a host and a path prefix such as ``example.org/es/``.  It fits its
host and all subdomains when the URL's path starts with the rule's path; of
several that fit, the longest decides.

Each distinct host and path is expanded into the host-suffix and path-prefix
expressions that a rule could equal, these meet the rules in an equi-join on a
short digest prefix, and the full digests confirm the match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty for null and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def _digests(expression: Column) -> list[Column]:
    digest = F.sha2(expression, 256)
    return [F.substring(digest, 1, PREFIX_DIGITS).alias("short"), digest.alias("digest")]


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``.  Rows that no
    rule fits get a null ``rule`` and the ``default`` verdict.  Of rules with
    the same host and path, ``block`` wins.  Null URLs have an empty host and
    path; repeated rows are each judged; a column of ``pages`` named like an
    added one is replaced.

    Only the expression shapes (labels in the host, characters in the path)
    that occur among the rules are tried.  Hosts have at most 127 labels and
    the shapes are few whatever the number of rules, so they are gathered.
    """
    rules = (
        rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
        .where(F.col("host").isNotNull())
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("rule", F.concat("host", "path"))
    )
    shapes = sorted(tuple(r) for r in rules.select(F.size(F.split("host", r"\.")), F.length("path")).distinct().collect())
    parts = pages.select(F.struct("*").alias("page"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    if not shapes:
        found = parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    else:
        labels = F.split("host", r"\.")
        tried = F.array(*[
            F.when(
                (F.size(labels) >= n) & (F.length("path") >= m),
                F.concat(F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."), F.substring("path", 1, m)),
            )
            for n, m in shapes
        ])
        asked = parts.where("host <> ''").select("host", "path").distinct()
        asked = asked.select("host", "path", F.explode(F.array_compact(tried)).alias("expression"))
        asked = asked.select("host", "path", *_digests(F.col("expression")))
        listed = rules.select("rule", F.col("verdict").alias("rule_verdict"), *_digests(F.col("rule")))
        best = (
            asked.join(listed.withColumnRenamed("digest", "full"), "short")
            .where(F.col("digest") == F.col("full"))
            .groupBy("host", "path")
            .agg(F.max_by(F.struct("rule", "rule_verdict"), F.struct(F.length("rule"), F.col("rule"))).alias("best"))
        )
        found = parts.join(best, ["host", "path"], "left").select(
            "page", "host", "path", F.col("best.rule").alias("rule"),
            F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
        )
    added = ["host", "path", "rule", "verdict"]
    return found.select(*[F.col("page").getField(c).alias(c) for c in pages.columns if c not in added], *added)
