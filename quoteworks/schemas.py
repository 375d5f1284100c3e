"""Explicit schemas of the datasets the jobs read and write."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The nine positional fields of a daily quote line, in file order.
QUOTE_SCHEMA = StructType(
    [
        StructField("exchange", StringType()),
        StructField("symbol", StringType()),
        StructField("date", StringType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", LongType()),
        StructField("adj_close", DoubleType()),
    ]
)
QUOTE_COLUMNS = [f.name for f in QUOTE_SCHEMA.fields]

# The five price columns a range job may be asked for.
PRICE_COLUMNS = ("open", "high", "low", "close", "adj_close")

# A saved volume-totals report: symbol<TAB>total.
VOLUME_TOTALS_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("total_volume", LongType()),
    ]
)

# One line of the ratings log: user, item, rating, Unix seconds.
RATING_FIELDS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("rating", IntegerType()),
        StructField("ts", LongType()),
    ]
)
RATING_COLUMNS = ["pos"] + [f.name for f in RATING_FIELDS.fields]

# A landed feed line as stored: file, 1-based line number, raw text.
FEED_LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", StringType(), False),
    ]
)
