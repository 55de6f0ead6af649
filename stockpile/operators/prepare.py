"""Preparation: attach listings to daily prices, and account for what the join drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpile.operators.listings import clean_listings, listing_versions
from stockpile.schemas import STOCK_COLUMNS


def prepare_stock_data(
    prices: DataFrame, listings: DataFrame, held_out_path: str | None = None
) -> DataFrame:
    """The eleven-column stock data: every price row of a ticker with one listing.

    ``adj_close`` is dropped; prices are copied unchanged, NULLs, zeros and
    repeats included. The clean listings are one row per ticker, so Spark's
    size-based planner broadcasts them while they fit under the broadcast
    threshold and falls back to a shuffle join beyond it.
    """
    clean = clean_listings(listings, held_out_path)
    return prices.join(clean, "ticker", "inner").select(*STOCK_COLUMNS)


def unlisted_prices(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Tickers of the price history that preparation drops, with the rows they lose."""
    per_ticker = prices.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    status = listing_versions(listings).select(
        "ticker", F.size("versions").alias("n_listings")
    )
    return (
        per_ticker.join(status, "ticker", "left")
        .where(F.col("n_listings").isNull() | (F.col("n_listings") >= 2))
        .select(
            "ticker",
            F.when(F.col("n_listings").isNull(), F.lit("no_listing"))
            .otherwise(F.lit("conflicting_listings"))
            .alias("reason"),
            "rows",
            "first_date",
            "last_date",
        )
    )


def conflicting_closes(prices: DataFrame) -> DataFrame:
    """Stock-days whose rows carry two or more different non-NULL closes."""
    return (
        prices.groupBy("ticker", "date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.array_sort(F.collect_set("close")).alias("closes"),
        )
        .where(F.size("closes") >= 2)
    )


BAR_COLUMNS = ["ticker", "open", "close", "low", "high", "volume", "date"]


def judged_bars(prices: DataFrame) -> DataFrame:
    """Each different bar once, with the ``reason`` to hold it out, NULL for a sound one.

    A sound bar has a close, only finite prices above 0, no negative volume
    and a low not above its high, and no other such bar on its stock-day.
    """
    bars = prices.select(*BAR_COLUMNS).distinct()
    wrong_price = F.lit(False)
    for name in ("open", "close", "low", "high"):
        usable = (F.col(name) > 0) & (F.col(name) < float("inf"))
        wrong_price = wrong_price | F.coalesce(~usable, F.lit(False))
    wrong = (
        F.when(F.col("close").isNull(), "no_close")
        .when(wrong_price, "bad_price")
        .when(F.col("volume") < 0, "negative_volume")
        .when(F.col("low") > F.col("high"), "low_above_high")
    )
    day = Window.partitionBy("ticker", "date")
    rivals = F.count(F.when(F.col("reason").isNull(), 1)).over(day)
    return (
        bars.withColumn("reason", wrong)
        .withColumn("rivals", rivals)
        .withColumn("reason", F.coalesce("reason", F.when(F.col("rivals") > 1, "contradictory")))
        .drop("rivals")
    )


def clean_prices(prices: DataFrame, out_dir: str) -> DataFrame:
    """One sound bar per stock and trading day.

    Bars are judged once and written under ``out_dir``, the sound ones to
    ``status=clean`` and the others, with their reason, to ``status=held_out``.
    """
    status = F.when(F.col("reason").isNull(), "clean").otherwise("held_out")
    judged = judged_bars(prices).withColumn("status", status)
    judged.write.mode("overwrite").partitionBy("status").parquet(out_dir)
    written = prices.sparkSession.read.schema(judged.schema).parquet(out_dir)
    return written.where("status = 'clean'").select(*BAR_COLUMNS)


CLEAN_PRICES_SQL = """
WITH bars AS (SELECT DISTINCT ticker, open, close, low, high, volume, date FROM daily_prices),
sound AS (
  SELECT *, count(*) OVER (PARTITION BY ticker, date) AS n FROM bars
  WHERE close > 0 AND isfinite(close)
    AND coalesce(open > 0 AND isfinite(open), true)
    AND coalesce(low > 0 AND isfinite(low), true)
    AND coalesce(high > 0 AND isfinite(high), true)
    AND coalesce(volume >= 0, true) AND coalesce(low <= high, true)
)
SELECT ticker, open, close, low, high, volume, date FROM sound WHERE n = 1
"""

_NORM = r"""
norm AS (
  SELECT DISTINCT ticker, exchange, name,
    CASE WHEN regexp_matches(sector, '^\s*([nN]/[aA])?\s*$') THEN NULL ELSE sector END AS sector,
    CASE WHEN regexp_matches(industry, '^\s*([nN]/[aA])?\s*$') THEN NULL ELSE industry END AS industry
  FROM listings
), counts AS (SELECT ticker, count(*) AS n FROM norm GROUP BY ticker),
clean AS (SELECT norm.* FROM norm JOIN counts ON norm.ticker = counts.ticker WHERE n = 1)
"""

PREPARE_STOCK_DATA_SQL = (
    "WITH "
    + _NORM
    + """
SELECT p.ticker, p.open, p.close, p.low, p.high, p.volume, p.date,
       c.exchange, c.name, c.sector, c.industry
FROM daily_prices p JOIN clean c ON p.ticker = c.ticker
"""
)

UNLISTED_PRICES_SQL = (
    "WITH "
    + _NORM
    + """
, per AS (SELECT ticker, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
          FROM daily_prices GROUP BY ticker)
SELECT per.ticker,
       CASE WHEN counts.n IS NULL THEN 'no_listing' ELSE 'conflicting_listings' END AS reason,
       rows, first_date, last_date
FROM per LEFT JOIN counts ON per.ticker = counts.ticker
WHERE counts.n IS NULL OR counts.n >= 2
"""
)

CONFLICTING_CLOSES_SQL = """
SELECT ticker, date, count(*) AS rows, list_sort(list_distinct(list(close))) AS closes
FROM daily_prices GROUP BY ticker, date
HAVING count(DISTINCT close) >= 2
"""
