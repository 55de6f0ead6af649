"""Delimited text sources: the raw price and listing files and header-typed reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stockpile.functions import missing_word_to_null
from stockpile.schemas import LISTINGS, PRICES
from stockpile.sources.records import read_delimited_records


def read_prices_csv(spark: SparkSession, path: str) -> DataFrame:
    """The comma-separated price file, read with the declared schema."""
    return read_delimited_records(spark, path, PRICES).select(*PRICES.names)


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """The comma-separated listing file as five text columns; names may hold
    commas, quotes and line breaks. Empty and 'N/A' classifications become NULL."""
    return read_delimited_records(spark, path, LISTINGS).select(
        "ticker",
        "exchange",
        "name",
        missing_word_to_null("sector").alias("sector"),
        missing_word_to_null("industry").alias("industry"),
    )


def split_csv(spark: SparkSession, path: str, schema: StructType, out_dir: str) -> DataFrame:
    """The rows of a comma-separated file that fit the declared schema.

    The file is parsed once and written under ``out_dir``: fitting rows to
    ``status=valid``, other records as they stand to ``status=malformed``.
    """
    parsed = read_delimited_records(spark, path, schema)
    parsed = parsed.withColumn("status", F.when(F.col("malformed_line").isNull(), "valid").otherwise("malformed"))
    parsed.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    written = spark.read.schema(parsed.schema).parquet(out_dir)
    return written.where("status = 'valid'").select(*schema.names)


def read_delimited(spark: SparkSession, path: str, sep: str = ";", infer: bool = True) -> DataFrame:
    """Any delimited file with a header, with inferred column types, or with
    every column as text when ``infer`` is false."""
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", infer)
        .csv(path)
    )


__all__ = ["read_delimited", "read_listings_csv", "read_prices_csv", "split_csv"]


# What the comma-separated round trips must give back, as DuckDB SQL over the
# original tables: the prices unchanged, and the listings with empty and
# 'N/A' classifications read as NULL.
PRICES_CSV_ROUNDTRIP_SQL = "SELECT * FROM daily_prices"

LISTINGS_CSV_ROUNDTRIP_SQL = r"""
SELECT ticker, exchange, name,
  CASE WHEN regexp_matches(sector, '^\s*([nN]/[aA])?\s*$') THEN NULL ELSE sector END AS sector,
  CASE WHEN regexp_matches(industry, '^\s*([nN]/[aA])?\s*$') THEN NULL ELSE industry END AS industry
FROM listings
"""
