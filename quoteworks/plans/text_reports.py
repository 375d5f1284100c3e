"""The stock jobs as a chain that starts and ends in text files."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import market
from ..sources.quote_text import read_quotes, read_volume_totals
from ..sources.reports import read_report, write_report


def run_stock_jobs(spark: SparkSession, quotes: str, reports: str, price_column: str = "Adj_Close") -> DataFrame:
    """Run all five jobs on the tab-separated quote text at ``quotes``.

    Each writes a folder of ``key<TAB>value`` lines under ``reports``, none of
    which may exist: ``volume`` (total per symbol), ``volume_ranking`` (the lines of that
    report, least volume first), ``open_range`` and ``price_range`` (lowest and
    highest price per symbol) and ``advance_decline`` (per date).  Returned are
    the lines of all reports with their ``job`` and ``line_no``.

    A job fails on a line that lacks a field it uses or has an unparsable number there.  An
    unknown price column is refused before anything is read.
    """
    market.check_price_column(price_column)
    lines = read_quotes(spark, quotes, all_fields=True)

    def folder(job: str) -> str:
        return os.path.join(reports, job)

    write_report(market.total_volume(lines), folder("volume"), "symbol", "total_volume")
    ranked = market.sort_by_volume(read_volume_totals(spark, folder("volume")))
    write_report(ranked, folder("volume_ranking"), "symbol", "total_volume", order=[])
    write_report(market.range_report(market.open_range(lines)), folder("open_range"), "symbol", "report")
    write_report(market.range_report(market.price_range(lines, price_column)), folder("price_range"), "symbol", "report")
    write_report(market.advance_decline_report(market.advance_decline(lines)), folder("advance_decline"), "date", "report")

    jobs = ["volume", "volume_ranking", "open_range", "price_range", "advance_decline"]
    return reduce(DataFrame.union, [read_report(spark, folder(job)).select(F.lit(job).alias("job"), "*") for job in jobs])
