"""The summary per stock and calendar year that all three jobs reduce to.

Daily rows are aggregated once, by ``(ticker, year)``, before anything is
joined to them: the shuffle carries only the price columns, and Spark's
partial aggregation combines each task's rows of a key before they leave the
task, so a ticker whose history is delivered many times over reaches the
shuffle as one row per task. Company attributes are joined afterwards, to a
table some 250 times smaller than the daily rows.

First and last close follow one rule everywhere: the close on the earliest
and latest dates that have a non-NULL close; when such a date repeats with
different closes, the lowest counts as first and the highest as last. Both
come from ``min``/``max`` over ``(date, close)`` pairs, which Spark compares
field by field.

Sums of prices are exact (see :mod:`stockpile.functions.exact`), so they do not
depend on partitioning or order. Only the queries that show them pay for them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpile.functions import year_of
from stockpile.functions.exact import band, combined, in_band
from stockpile.operators.listings import clean_listings


def _day_close() -> Column:
    return F.when(
        F.col("close").isNotNull(), F.struct(F.col("date").alias("d"), F.col("close").alias("c"))
    )


#: Every unrounded measure per ticker and year: what is aggregated, and how, be it over
#: daily rows or over partial results.
MEASURES = {
    "first": (F.min, _day_close),
    "last": (F.max, _day_close),
    "min_close": (F.min, lambda: F.col("close")),
    "max_close": (F.max, lambda: F.col("close")),
    "min_price": (F.min, lambda: F.col("low")),
    "max_price": (F.max, lambda: F.col("high")),
    "total_volume": (F.sum, lambda: F.col("volume")),
    "n_volume": (F.sum, lambda: F.col("volume").isNotNull().cast("long")),
    "n_obs": (F.sum, lambda: F.col("close").isNotNull().cast("long")),
}
SUMMED = ("open", "close")


def since_year(rows: DataFrame, min_year: int | None) -> DataFrame:
    """Rows dated in ``min_year`` or later, compared on the date column so the
    filter reaches the Parquet scan."""
    if min_year is None:
        return rows
    return rows.where(F.col("date") >= F.lit(_dt.date(min_year, 1, 1)))


def aggregate_ticker_years(
    rows: DataFrame,
    min_year: int | None = None,
    labels: tuple[str, ...] = (),
    within: tuple[str, ...] = (),
    price_sums: bool = False,
) -> DataFrame:
    """Group daily rows by ticker and year into the unrounded measures.

    ``labels`` are text columns of the rows that have one value per group, or
    of which the smallest counts. ``within`` names further columns to group
    by. ``price_sums`` adds ``price_sums``: the sums of opens and closes for
    each pair of magnitudes among the group's rows, nearly always one.
    """
    keys = ["ticker", "year", *within]
    how = {name: (function, value()) for name, (function, value) in MEASURES.items()}
    how |= {name: (F.min, F.col(name)) for name in labels}
    out = since_year(rows, min_year).withColumn("year", year_of("date"))
    if price_sums:
        bands = [f"{name}_band" for name in SUMMED]
        out = out.withColumns({f"{name}_band": band(name) for name in SUMMED})
        sums = [F.sum(in_band(name)).alias(f"{name}_sum") for name in SUMMED]
        out = out.groupBy(*keys, *bands).agg(*[f(value).alias(name) for name, (f, value) in how.items()], *sums)
        how = {name: (function, F.col(name)) for name, (function, _) in how.items()}
        how["price_sums"] = F.collect_list, F.struct(*bands, *[f"{name}_sum" for name in SUMMED])
    out = out.groupBy(*keys).agg(*[function(value).alias(name) for name, (function, value) in how.items()])
    return out.withColumns(
        {
            "first_close": F.col("first.c"),
            "last_close": F.col("last.c"),
            "avg_volume": F.try_divide(F.col("total_volume").cast("double"), F.col("n_volume")),
        }
    ).drop("first", "last")


def listed_summary(
    prices: DataFrame, listings: DataFrame, min_year: int | None = None, price_sums: bool = False
) -> DataFrame:
    """Measures per ticker and year for tickers with one clean listing,
    with the listing's name, sector and industry."""
    return aggregate_ticker_years(prices, min_year, price_sums=price_sums).join(
        clean_listings(listings), "ticker", "inner"
    )


def ticker_year_summary(prices: DataFrame, listings: DataFrame) -> DataFrame:
    """Public form of the summary: every measure, sums as doubles."""
    s = listed_summary(prices, listings, price_sums=True)
    sums = [
        combined("price_sums", (f"{name}_band", f"{name}_sum", 1)).alias(f"sum_{name}") for name in SUMMED
    ]
    return s.select(
        "ticker",
        "year",
        "name",
        "sector",
        "industry",
        "first_close",
        "last_close",
        "min_close",
        "max_close",
        "min_price",
        "max_price",
        "avg_volume",
        "total_volume",
        *sums,
        "n_obs",
    )


# DuckDB SQL for the same rows, used as an independent test of the summary.
SUMMARY_CTE = r"""
norm AS (
  SELECT DISTINCT ticker, exchange, name,
    CASE WHEN regexp_matches(sector, '^\s*([nN]/[aA])?\s*$') THEN NULL ELSE sector END AS sector,
    CASE WHEN regexp_matches(industry, '^\s*([nN]/[aA])?\s*$') THEN NULL ELSE industry END AS industry
  FROM listings
), counts AS (SELECT ticker, count(*) AS n FROM norm GROUP BY ticker),
clean AS (SELECT norm.* FROM norm JOIN counts ON norm.ticker = counts.ticker WHERE n = 1),
stock AS (
  SELECT p.ticker, p.open, p.close, p.low, p.high, p.volume, p.date,
         c.exchange, c.name, c.sector, c.industry, CAST(year(p.date) AS INTEGER) AS year
  FROM daily_prices p JOIN clean c ON p.ticker = c.ticker
),
summary AS (
  SELECT ticker, year, name, sector, industry,
    min({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL).c AS first_close,
    max({'d': date, 'c': close}) FILTER (WHERE close IS NOT NULL).c AS last_close,
    min(close) AS min_close, max(close) AS max_close,
    min(low) AS min_price, max(high) AS max_price,
    avg(volume) AS avg_volume, CAST(sum(volume) AS BIGINT) AS total_volume,
    sum(open) AS sum_open, sum(close) AS sum_close, count(close) AS n_obs
  FROM stock GROUP BY ticker, year, name, sector, industry
)
"""

TICKER_YEAR_SUMMARY_SQL = "WITH " + SUMMARY_CTE + " SELECT * FROM summary"
