"""Command-line entry for the report and split jobs.

    python -m quoteworks total-volume   INPUT OUTPUT [--overwrite]
    python -m quoteworks volume-ranking TOTALS OUTPUT [--overwrite]
    python -m quoteworks open-range     INPUT OUTPUT [--overwrite]
    python -m quoteworks price-range    INPUT OUTPUT COLUMN [--overwrite]
    python -m quoteworks advance-decline INPUT OUTPUT [--overwrite]
    python -m quoteworks kfold-split    OUTPUT RATINGS... [--folds 5]
    python -m quoteworks holdout-split  BASE_NAME START STOP [MAX_TEST] RATINGS... --out OUTPUT

INPUT is tab-separated quote text, or a Parquet dataset when it ends in
``.parquet``.  RATINGS are tab-separated rating files read in argument
order.  The exit status is 0 on success and 1 on any failure, including an
existing OUTPUT without ``--overwrite``, an unknown price column (checked
before any data is read) and a 64-bit volume overflow.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from .operators import market, splits
from .sources.quote_text import read_quote_input, read_volume_totals
from .sources.ratings_text import read_ratings
from .sources.reports import write_report
from .sources.splits_io import write_splits


def _mode(args) -> str:
    return "overwrite" if args.overwrite else "errorifexists"


def _session() -> SparkSession:
    return SparkSession.builder.appName("quoteworks").getOrCreate()


def run(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="quoteworks")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("total-volume", "volume-ranking", "open-range", "advance-decline"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
        p.add_argument("--overwrite", action="store_true")
    p = sub.add_parser("price-range")
    p.add_argument("input")
    p.add_argument("output")
    p.add_argument("column")
    p.add_argument("--overwrite", action="store_true")
    p = sub.add_parser("kfold-split")
    p.add_argument("output")
    p.add_argument("ratings", nargs="+")
    p.add_argument("--folds", type=int, default=5)
    p.add_argument("--overwrite", action="store_true")
    p = sub.add_parser("holdout-split")
    p.add_argument("base_name")
    p.add_argument("start", type=int)
    p.add_argument("stop", type=int)
    p.add_argument("rest", nargs="+", help="[MAX_TEST] RATINGS...")
    p.add_argument("--out", required=True)
    p.add_argument("--overwrite", action="store_true")
    try:
        args = parser.parse_args(argv)
    except SystemExit:
        return 1
    try:
        if args.job == "price-range":
            market.check_price_column(args.column)  # refuse before any work
        spark = _session()
        if args.job == "total-volume":
            totals = market.total_volume(read_quote_input(spark, args.input))
            write_report(totals, args.output, "symbol", "total_volume", _mode(args))
        elif args.job == "volume-ranking":
            ranked = market.sort_by_volume(read_volume_totals(spark, args.input))
            write_report(ranked, args.output, "symbol", "total_volume", _mode(args), order=[])
        elif args.job in ("open-range", "price-range"):
            column = "open" if args.job == "open-range" else args.column
            ranges = market.price_range(read_quote_input(spark, args.input), column)
            write_report(market.range_report(ranges), args.output, "symbol", "report", _mode(args))
        elif args.job == "advance-decline":
            counts = market.advance_decline(read_quote_input(spark, args.input))
            write_report(market.advance_decline_report(counts), args.output, "date", "report", _mode(args))
        elif args.job == "kfold-split":
            folds = splits.kfold_splits(read_ratings(spark, args.ratings), args.folds)
            write_splits(folds, args.output, ("fold", "split"), _mode(args))
        elif args.job == "holdout-split":
            rest = args.rest
            max_test, paths = (int(rest[0]), rest[1:]) if rest[0].lstrip("-").isdigit() else (0, rest)
            if not paths:
                raise ValueError("no rating files given")
            labelled = splits.holdout_split(read_ratings(spark, paths), args.start, args.stop, max_test)
            write_splits(labelled.withColumn("name", F.lit(args.base_name)), args.out,
                         ("name", "split"), _mode(args))
    except Exception as exc:  # any failure becomes exit status 1
        print(f"quoteworks {args.job}: {type(exc).__name__}: {exc}", file=sys.stderr)
        return 1
    return 0


def main() -> None:
    sys.exit(run(sys.argv[1:]))
