"""Text keys that need Unicode normalisation, which Spark SQL lacks."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _title_key(s: pd.Series) -> pd.Series:
    return s.map(
        lambda t: None if t is None else " ".join(unicodedata.normalize("NFC", t).split()).lower()
    )


_title_key_udf = F.pandas_udf(_title_key, StringType())


def title_key(title: Column) -> Column:
    """NFC-normalised, trimmed, white-space-collapsed, lower-cased title.
    An Arrow-batched pandas function, since Spark has no NFC function."""
    return _title_key_udf(title)
