"""Split-file sink: one tab-separated dataset per split, in split order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ..operators.splits import RATING_ORDER
from .ratings_text import rating_line


def write_splits(df: DataFrame, path: str, parts: Sequence[str] = ("split",),
                 mode: str = "errorifexists", presorted: bool = False) -> None:
    """Write ``path/<part>=<value>/...`` text datasets of ``user item rating
    ts`` lines, each sorted by user, item, then log position.

    One range sort over ``parts + order`` feeds a partitioned write; the
    writer needs no second sort because the rows already arrive grouped by
    the partition columns, and part files in name order are in line order.
    ``presorted`` marks a frame whose tasks already hold consecutive ranges
    of that order (the output of ``number_split_files``): a sort within each
    task then replaces the global sort and its shuffle.
    """
    keys = [*parts, *RATING_ORDER]
    ordered = df.sortWithinPartitions(*keys) if presorted else df.orderBy(*keys)
    (
        ordered.select(*parts, rating_line().alias("value"))
        .write.mode(mode)
        .partitionBy(*parts)
        .text(path)
    )
