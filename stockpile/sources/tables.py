"""Parquet tables by name inside a data folder.

Only the columns and rows a query uses are read: Spark prunes columns and
pushes comparisons on plain columns down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_prices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "daily_prices")


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listings")


def read_stock_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_lines")


def read_price_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_feed")
