"""Company listings: classification cleaning, conflict detection, the clean dimension.

A ticker is usable when all of its listing rows are identical once empty and
'N/A' classifications are NULL. Listings are grouped by ticker in a single
shuffle; each ticker holds only its own few listing rows, so the per-ticker
set stays small however large the price history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile.functions import missing_word_to_null

LISTING_COLUMNS = ["ticker", "exchange", "name", "sector", "industry"]


def normalise_listings(listings: DataFrame) -> DataFrame:
    """Listings with empty or 'N/A' sector and industry turned into NULL."""
    return listings.select(
        "ticker",
        "exchange",
        "name",
        missing_word_to_null("sector").alias("sector"),
        missing_word_to_null("industry").alias("industry"),
    )


def listing_versions(listings: DataFrame) -> DataFrame:
    """One row per ticker with its distinct normalised listing rows as an array."""
    norm = normalise_listings(listings)
    body = F.struct("exchange", "name", "sector", "industry")
    return norm.groupBy("ticker").agg(F.array_sort(F.collect_set(body)).alias("versions"))


def clean_listings(listings: DataFrame, held_out_path: str | None = None) -> DataFrame:
    """One row per ticker whose normalised listing rows are all identical.

    Tickers with two or more different listings are left out; when
    ``held_out_path`` is given they are also written there as Parquet.
    """
    versions = listing_versions(listings)
    if held_out_path is not None:
        _conflicts_from(versions).write.mode("overwrite").parquet(held_out_path)
    return versions.where(F.size("versions") == 1).select(
        "ticker", F.inline(F.col("versions"))
    )


def _conflicts_from(versions: DataFrame) -> DataFrame:
    return versions.where(F.size("versions") >= 2).select(
        "ticker",
        F.explode("versions").alias("v"),
        F.size("versions").cast("long").alias("listings"),
    ).select("ticker", "v.exchange", "v.name", "v.sector", "v.industry", "listings")


def listing_conflicts(listings: DataFrame) -> DataFrame:
    """Every distinct listing row of tickers that have two or more of them."""
    return _conflicts_from(listing_versions(listings))


CLEAN_LISTINGS_SQL = r"""
WITH norm AS (
  SELECT DISTINCT ticker, exchange, name,
    CASE WHEN regexp_matches(sector, '^\s*([nN]/[aA])?\s*$') THEN NULL ELSE sector END AS sector,
    CASE WHEN regexp_matches(industry, '^\s*([nN]/[aA])?\s*$') THEN NULL ELSE industry END AS industry
  FROM listings
), counts AS (SELECT ticker, count(*) AS n FROM norm GROUP BY ticker)
SELECT norm.ticker, exchange, name, sector, industry
FROM norm JOIN counts ON norm.ticker = counts.ticker WHERE n = 1
"""

LISTING_CONFLICTS_SQL = r"""
WITH norm AS (
  SELECT DISTINCT ticker, exchange, name,
    CASE WHEN regexp_matches(sector, '^\s*([nN]/[aA])?\s*$') THEN NULL ELSE sector END AS sector,
    CASE WHEN regexp_matches(industry, '^\s*([nN]/[aA])?\s*$') THEN NULL ELSE industry END AS industry
  FROM listings
), counts AS (SELECT ticker, count(*) AS n FROM norm GROUP BY ticker)
SELECT norm.ticker, exchange, name, sector, industry, n AS listings
FROM norm JOIN counts ON norm.ticker = counts.ticker WHERE n >= 2
"""
