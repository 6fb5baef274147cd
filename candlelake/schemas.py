"""Schemas of the stored tables, the landed feed and the derived outputs.

Codes are always text: a schema is passed on every read so that codes such as
``005930`` keep their leading zeros.
"""

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 2)
"""Stored price type: 10 integer digits and cents."""

INSTRUMENTS = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

PRICE_BARS = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", PRICE),
        T.StructField("high", PRICE),
        T.StructField("low", PRICE),
        T.StructField("close", PRICE),
        T.StructField("volume", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("list_pos", T.IntegerType()),
    ]
)

DELIVERIES = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("lookback_days", T.IntegerType()),
    ]
)

FEED_ROWS = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Open", T.StringType()),
        T.StructField("High", T.StringType()),
        T.StructField("Low", T.StringType()),
        T.StructField("Close", T.StringType()),
        T.StructField("Volume", T.StringType()),
    ]
)

DELISTINGS = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("delisted_on", T.DateType()),
        T.StructField("reason", T.StringType()),
    ]
)

TABLES = {
    "instruments": INSTRUMENTS,
    "price_bars": PRICE_BARS,
    "watchlist": WATCHLIST,
    "deliveries": DELIVERIES,
    "feed_rows": FEED_ROWS,
    "delistings": DELISTINGS,
}
"""Every table the library reads, by name."""

MEASURES = ["open", "high", "low", "close", "volume"]
"""The five measures of a daily bar."""

BAR_COLUMNS = ["stock_code", "date", *MEASURES]
