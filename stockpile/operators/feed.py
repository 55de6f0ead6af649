"""The daily price feed: settling bars, auditing restatements, merging into history.

A feed record can be delivered more than once (same ``feed_id``, same
content) and a stock-day can be sent again with another close. The
standing bar of a stock-day is its record with the latest ``received_at``,
the larger ``feed_id`` breaking ties. Every function here shuffles the feed
once, by ``(ticker, date)``: copies of a record share that key, so the
re-sent copies are removed and the standing bar chosen inside the same
partitions. A stock-day holds only its few versions, so no key can skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAR_FIELDS = ["open", "close", "adj_close", "low", "high", "volume"]
PRICE_COLUMNS = ["ticker", "open", "close", "adj_close", "low", "high", "volume", "date"]


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per ``feed_id``, partitioned by ``(ticker, date)``."""
    by_day = feed.repartition("ticker", "date")
    return by_day.dropDuplicates(["ticker", "date", "feed_id"])


def _version(*fields: str):
    return F.struct(F.col("received_at").alias("_at"), F.col("feed_id").alias("_id"), *fields)


def latest_bars(feed: DataFrame) -> DataFrame:
    """The standing bar of every stock-day in the feed, with its version count."""
    rec = distinct_records(feed)
    g = rec.groupBy("ticker", "date").agg(
        F.max(_version(*BAR_FIELDS)).alias("s"), F.count(F.lit(1)).alias("versions")
    )
    return g.select(
        "ticker",
        "date",
        F.col("s._id").alias("feed_id"),
        *[F.col(f"s.{c}").alias(c) for c in BAR_FIELDS],
        F.col("s._at").alias("received_at"),
        "versions",
    )


def restatements(feed: DataFrame) -> DataFrame:
    """Stock-days sent more than once, with their first and standing close."""
    rec = distinct_records(feed)
    g = rec.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(_version("close")).alias("first"),
        F.max(_version("close")).alias("last"),
    )
    return g.where(F.col("versions") >= 2).select(
        "ticker",
        "date",
        "versions",
        F.col("first.close").alias("first_close"),
        F.col("last.close").alias("final_close"),
        F.col("first._at").alias("first_received_at"),
        F.col("last._at").alias("last_received_at"),
        (~F.col("first.close").eqNullSafe(F.col("last.close"))).alias("changed"),
    )


def utc_date(ts) -> F.Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_bars(feed: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Records received two or more UTC days after their trading day."""
    rec = distinct_records(feed)
    w = Window.partitionBy("ticker", "date")
    first = F.min(F.struct("received_at", "feed_id")).over(w)
    lag = F.datediff(utc_date(F.col("received_at")), F.col("date"))
    return (
        rec.select("feed_id", "ticker", "date", "received_at", lag.alias("lag_days"), first.alias("_first"))
        .where(F.col("lag_days") >= min_lag_days)
        .select(
            "feed_id",
            "ticker",
            "date",
            "received_at",
            F.col("lag_days").cast("int").alias("lag_days"),
            (F.struct("received_at", "feed_id") != F.col("_first")).alias("restated"),
        )
    )


def merge_bars(prices: DataFrame, latest: DataFrame) -> DataFrame:
    """Price history with each standing feed bar replacing every stored row of
    its stock-day, and inserted where the day is new."""
    keys = latest.select("ticker", "date")
    kept = prices.join(keys, ["ticker", "date"], "left_anti").select(*PRICE_COLUMNS)
    return kept.unionByName(latest.select(*PRICE_COLUMNS))


def merge_counts(prices: DataFrame, latest: DataFrame) -> DataFrame:
    """Numbers of inserted and replaced stock-days for a merge."""
    stored = prices.select("ticker", "date").distinct().withColumn("_stored", F.lit(True))
    k = latest.select("ticker", "date").join(stored, ["ticker", "date"], "left")
    return k.agg(
        F.sum(F.when(F.col("_stored").isNull(), 1).otherwise(0)).cast("long").alias("inserted"),
        F.sum(F.when(F.col("_stored"), 1).otherwise(0)).cast("long").alias("replaced"),
    )


_DISTINCT = "rec AS (SELECT DISTINCT * FROM price_feed)"

FEED_LATEST_BARS_SQL = f"""
WITH {_DISTINCT},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, feed_id DESC) AS r,
         count(*) OVER (PARTITION BY ticker, date) AS versions
  FROM rec
)
SELECT ticker, date, feed_id, open, close, adj_close, low, high, volume, received_at, versions
FROM ranked WHERE r = 1
"""

FEED_RESTATEMENTS_SQL = f"""
WITH {_DISTINCT},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY received_at, feed_id) AS a,
            row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, feed_id DESC) AS z,
            count(*) OVER (PARTITION BY ticker, date) AS versions
  FROM rec
)
SELECT f.ticker, f.date, f.versions, f.close AS first_close, l.close AS final_close,
       f.received_at AS first_received_at, l.received_at AS last_received_at,
       f.close IS DISTINCT FROM l.close AS changed
FROM ranked f JOIN ranked l ON f.ticker = l.ticker AND f.date = l.date AND l.z = 1
WHERE f.a = 1 AND f.versions >= 2
"""

FEED_LATE_BARS_SQL = f"""
WITH {_DISTINCT},
x AS (
  SELECT *, (CAST(timezone('UTC', received_at) AS DATE) - date) AS lag_days,
         row_number() OVER (PARTITION BY ticker, date ORDER BY received_at, feed_id) AS a
  FROM rec
)
SELECT feed_id, ticker, date, received_at, CAST(lag_days AS INTEGER) AS lag_days, a > 1 AS restated
FROM x WHERE lag_days >= 2
"""

FEED_UPSERT_PRICES_SQL = f"""
WITH {_DISTINCT},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC, feed_id DESC) AS r
  FROM rec
), latest AS (SELECT * FROM ranked WHERE r = 1)
SELECT ticker, open, close, adj_close, low, high, volume, date FROM daily_prices p
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.ticker = p.ticker AND l.date = p.date)
UNION ALL
SELECT ticker, open, close, adj_close, low, high, volume, date FROM latest
"""
