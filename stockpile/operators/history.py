"""The merged price history: all versions of its bars, its gaps, and industry indexes drawn from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpile.operators.feed import BAR_FIELDS, FEED_UPSERT_PRICES_SQL, distinct_records
from stockpile.operators.listings import CLEAN_LISTINGS_SQL
from stockpile.operators.prepare import CLEAN_PRICES_SQL

DAY = ["ticker", "date"]


def bar_versions(prices: DataFrame, records: DataFrame) -> DataFrame:
    """Every stored bar and every feed record, with the span of time in which it stood.

    The stored bars of a stock-day come first and count as one version; its
    records follow by arrival. ``valid_from`` is NULL for stored bars,
    ``valid_to`` for the version that stands now.
    """
    sent = distinct_records(records)
    order = Window.partitionBy(*DAY).orderBy("received_at", "feed_id")
    later = sent.select(
        *DAY, "feed_id", *BAR_FIELDS, F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(order).alias("valid_to"),
    )
    replaced = sent.groupBy(*DAY).agg(F.min("received_at").alias("valid_to"))
    stored = prices.join(replaced, DAY, "left").select(
        *DAY, F.lit(None).cast("bigint").alias("feed_id"), *BAR_FIELDS,
        F.lit(None).cast("timestamp").alias("valid_from"), "valid_to",
    )
    return stored.unionByName(later)


def standing_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The versions that stood at a moment: arrived by then, and not yet replaced."""
    arrived = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return versions.where(arrived & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def history_gaps(prices: DataFrame) -> DataFrame:
    """Each stock's longest runs of trading days without a row, between its first and its last one.

    Trading days are the dates on which any stock has a row. There are a few
    hundred a year, so they are numbered by one task and sent to all.
    """
    order = Window.orderBy("date")
    days = prices.select("date").distinct().select(
        "date", F.row_number().over(order).alias("n"),
        F.lag("date").over(order).alias("before"), F.lead("date").over(order).alias("after"),
    )
    own = Window.partitionBy("ticker").orderBy("date")
    missing = F.col("n") - F.lag("n").over(own) - 1
    return (
        prices.select(*DAY).distinct().join(F.broadcast(days), "date")
        .select("ticker", F.lag("after").over(own).alias("first_missing"), F.col("before").alias("last_missing"),
                missing.cast("int").alias("missing_days"))
        .where("missing_days > 0")
    )


def industry_index(bars: DataFrame, clean: DataFrame) -> DataFrame:
    """Each industry's index, day by day, from the mean return of the stocks that have one.

    ``bars`` holds one sound bar per stock and day, ``clean`` one listing per
    stock. The index starts from 100 before its first return. Returns are taken
    per stock and averaged per day before anything is ordered by industry, so
    an industry's window has one row per trading day, whatever its size.
    """
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("date"))
    returns = bars.withColumn("growth", F.col("close") / before - 1).where("growth IS NOT NULL")
    classified = clean.where("sector IS NOT NULL AND industry IS NOT NULL").select("ticker", "sector", "industry")
    daily = returns.join(classified, "ticker").groupBy("sector", "industry", "date").agg(
        F.count("*").alias("members"), F.avg("growth").alias("growth")
    )
    so_far = Window.partitionBy("sector", "industry").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "sector", "industry", "date", "members", (100 * F.product(1 + F.col("growth")).over(so_far)).alias("index_value")
    )


PRICE_HISTORY_VERSIONS_SQL = """
WITH rec AS (SELECT DISTINCT * FROM price_feed),
firsts AS (SELECT ticker, date, min(received_at) AS valid_to FROM rec GROUP BY ticker, date)
SELECT p.ticker, p.date, NULL AS feed_id, open, close, adj_close, low, high, volume, NULL AS valid_from, valid_to
FROM daily_prices p LEFT JOIN firsts f ON f.ticker = p.ticker AND f.date = p.date
UNION ALL
SELECT ticker, date, feed_id, open, close, adj_close, low, high, volume, received_at,
  lead(received_at) OVER (PARTITION BY ticker, date ORDER BY received_at, feed_id)
FROM rec
"""

HISTORY_GAPS_SQL = f"""
WITH merged AS ({FEED_UPSERT_PRICES_SQL}),
days AS (SELECT DISTINCT date FROM merged),
spans AS (SELECT ticker, min(date) AS first, max(date) AS last FROM merged GROUP BY ticker),
absent AS (
  SELECT s.ticker, d.date FROM spans s JOIN days d ON d.date BETWEEN s.first AND s.last
  ANTI JOIN merged m ON m.ticker = s.ticker AND m.date = d.date
),
numbered AS (
  SELECT a.ticker, a.date, n - row_number() OVER (PARTITION BY ticker ORDER BY a.date) AS run
  FROM absent a JOIN (SELECT date, row_number() OVER (ORDER BY date) AS n FROM days) d ON d.date = a.date
)
SELECT ticker, min(date) AS first_missing, max(date) AS last_missing, CAST(count(*) AS INTEGER) AS missing_days
FROM numbered GROUP BY ticker, run
"""

INDUSTRY_INDEX_SQL = f"""
WITH returns AS (
  SELECT ticker, date, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS growth
  FROM ({CLEAN_PRICES_SQL})
), daily AS (
  SELECT sector, industry, date, count(*) AS members, avg(growth) AS growth
  FROM returns r JOIN ({CLEAN_LISTINGS_SQL}) c ON c.ticker = r.ticker
  WHERE growth IS NOT NULL AND sector IS NOT NULL AND industry IS NOT NULL GROUP BY sector, industry, date
)
SELECT sector, industry, date, members,
  100 * exp(sum(ln(1 + growth)) OVER (PARTITION BY sector, industry ORDER BY date)) AS index_value
FROM daily
"""
