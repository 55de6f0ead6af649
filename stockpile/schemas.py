"""Declared schemas of the tables the library reads and writes."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PRICES = StructType(
    [
        StructField("ticker", StringType()),
        StructField("open", DoubleType()),
        StructField("close", DoubleType()),
        StructField("adj_close", DoubleType()),
        StructField("low", DoubleType()),
        StructField("high", DoubleType()),
        StructField("volume", LongType()),
        StructField("date", DateType()),
    ]
)

LISTINGS = StructType(
    [
        StructField("ticker", StringType()),
        StructField("exchange", StringType()),
        StructField("name", StringType()),
        StructField("sector", StringType()),
        StructField("industry", StringType()),
    ]
)

# The eleven-column stock data every job reads, in job-input order.
STOCK_DATA = StructType(
    [
        StructField("ticker", StringType()),
        StructField("open", DoubleType()),
        StructField("close", DoubleType()),
        StructField("low", DoubleType()),
        StructField("high", DoubleType()),
        StructField("volume", LongType()),
        StructField("date", DateType()),
        StructField("exchange", StringType()),
        StructField("name", StringType()),
        StructField("sector", StringType()),
        StructField("industry", StringType()),
    ]
)
STOCK_COLUMNS = [f.name for f in STOCK_DATA.fields]

STOCK_LINES = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

PRICE_FEED = StructType(
    [
        StructField("feed_id", LongType()),
        StructField("ticker", StringType()),
        StructField("date", DateType()),
        StructField("open", DoubleType()),
        StructField("close", DoubleType()),
        StructField("adj_close", DoubleType()),
        StructField("low", DoubleType()),
        StructField("high", DoubleType()),
        StructField("volume", LongType()),
        StructField("received_at", TimestampType()),
    ]
)

YEARLY_STATS = StructType(
    [
        StructField("ticker", StringType()),
        StructField("name", StringType()),
        StructField("year", IntegerType()),
        StructField("percentage_change", DoubleType()),
        StructField("min_price", DoubleType()),
        StructField("max_price", DoubleType()),
        StructField("avg_volume", DoubleType()),
    ]
)

INDUSTRY_REPORT = StructType(
    [
        StructField("sector", StringType()),
        StructField("industry", StringType()),
        StructField("year", IntegerType()),
        StructField("industry_change", DoubleType()),
        StructField("top_gainer_ticker", StringType()),
        StructField("top_gainer_name", StringType()),
        StructField("top_gainer_change", DoubleType()),
        StructField("top_volume_ticker", StringType()),
        StructField("top_volume_name", StringType()),
        StructField("top_volume", LongType()),
    ]
)

SHARED_TRENDS = StructType(
    [
        StructField("members", ArrayType(StringType())),
        StructField("changes", ArrayType(DoubleType())),
        StructField("years", ArrayType(IntegerType())),
    ]
)

QUARANTINE = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
    ]
)

__all__ = [
    "ArrayType",
    "BooleanType",
    "INDUSTRY_REPORT",
    "LISTINGS",
    "PRICES",
    "PRICE_FEED",
    "QUARANTINE",
    "SHARED_TRENDS",
    "STOCK_COLUMNS",
    "STOCK_DATA",
    "STOCK_LINES",
    "YEARLY_STATS",
]
