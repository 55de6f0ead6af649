"""Job 1: each stock's statistics per calendar year.

Built on the ticker-year summary, so the daily rows are read once and only
partial aggregates are shuffled. The per-day annotation joins the summary
back to the daily rows by ``(ticker, year)``: broadcast while the summary is
within a checked size, otherwise a shuffle join, which, unlike a window over
the daily rows, lets adaptive execution split a ticker-year that holds a
large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpile.functions import pct_change, rounded, year_of
from stockpile.operators.summary import SUMMARY_CTE, listed_summary

STATS_COLUMNS = ["ticker", "name", "year", "percentage_change", "min_price", "max_price", "avg_volume"]


def yearly_stats_from_summary(summary: DataFrame, round_prices: bool = False) -> DataFrame:
    """Percentage change (2 decimals), lowest low, highest high and mean volume."""
    change = rounded(pct_change("first_close", "last_close"), 2)
    if round_prices:
        lo, hi, vol = (rounded(c, 2) for c in ("min_price", "max_price", "avg_volume"))
    else:
        lo, hi, vol = F.col("min_price"), F.col("max_price"), F.col("avg_volume")
    return summary.select(
        "ticker",
        "name",
        F.col("year").cast("int").alias("year"),
        change.alias("percentage_change"),
        lo.alias("min_price"),
        hi.alias("max_price"),
        vol.alias("avg_volume"),
    )


def yearly_stats(prices: DataFrame, listings: DataFrame, round_prices: bool = False) -> DataFrame:
    """Job 1 on the stock data: one row per listed ticker and calendar year."""
    return yearly_stats_from_summary(listed_summary(prices, listings), round_prices)


def stock_history_from_stats(stats: DataFrame) -> DataFrame:
    """One row per stock with its yearly statistics as an array in year order.

    A stock's array has one element per year it traded, so its size is
    bounded by the calendar, not by the number of daily rows.
    """
    element = F.struct(
        "year", "percentage_change", "min_price", "max_price", "avg_volume"
    )
    return stats.groupBy("ticker", "name").agg(
        F.array_sort(F.collect_list(element)).alias("history")
    )


def stock_history(prices: DataFrame, listings: DataFrame) -> DataFrame:
    return stock_history_from_stats(yearly_stats(prices, listings))


def stock_history_since(prices: DataFrame, listings: DataFrame, start_years: tuple[int, ...]) -> DataFrame:
    """The history of every stock from each of ``start_years`` on, told apart by ``start_year``.

    A stock that no longer traded in that year or later has no row for it.
    """
    starts = F.explode(F.array(*map(F.lit, start_years))).alias("start_year")
    stats = yearly_stats(prices, listings).select(starts, "*").where("year >= start_year")
    element = F.struct("year", "percentage_change", "min_price", "max_price", "avg_volume")
    return stats.groupBy("start_year", "ticker", "name").agg(F.array_sort(F.collect_list(element)).alias("history"))


ANNOTATION_COLUMNS = [
    "ticker", "open", "close", "low", "high", "volume", "date", "exchange", "name",
    "sector", "industry", "year", "year_first_close", "year_last_close",
    "year_min_price", "year_max_price", "year_avg_volume",
]


def annotate_with_windows(stock: DataFrame) -> DataFrame:
    """The same per-day annotation from window functions over each
    ticker-year, as SQL versions of job 1 write it. Every row of a
    ticker-year goes to one task, so prefer :func:`daily_with_year_stats`
    when one ticker-year can be very large."""
    w = Window.partitionBy("ticker", "year")
    day_close = F.when(F.col("close").isNotNull(), F.struct(F.col("date").alias("d"), F.col("close").alias("c")))
    return stock.withColumn("year", year_of("date")).select(
        *stock.columns,
        "year",
        F.min(day_close).over(w).getField("c").alias("year_first_close"),
        F.max(day_close).over(w).getField("c").alias("year_last_close"),
        F.min("low").over(w).alias("year_min_price"),
        F.max("high").over(w).alias("year_max_price"),
        F.avg("volume").over(w).alias("year_avg_volume"),
    ).select(*ANNOTATION_COLUMNS)


def collapse_annotated(annotated: DataFrame) -> DataFrame:
    """Job 1 from per-day annotated rows: one row per distinct ticker-year."""
    years = annotated.select(
        "ticker", "name", "year", "year_first_close", "year_last_close",
        "year_min_price", "year_max_price", "year_avg_volume",
    ).distinct()
    return years.select(
        "ticker",
        "name",
        "year",
        rounded(pct_change("year_first_close", "year_last_close"), 2).alias("percentage_change"),
        F.col("year_min_price").alias("min_price"),
        F.col("year_max_price").alias("max_price"),
        F.col("year_avg_volume").alias("avg_volume"),
    )


# Ticker-years broadcast to every task at most. The broadcast rows hold a
# ticker, a year and five numbers (about 64 bytes), so the cap keeps the
# broadcast near 64 MB; the table grows with stocks times years of history,
# not with the number of daily rows.
MAX_BROADCAST_TICKER_YEARS = 1_000_000


def daily_with_year_stats(
    prices: DataFrame,
    listings: DataFrame,
    method: str = "join",
    max_broadcast_rows: int = MAX_BROADCAST_TICKER_YEARS,
) -> DataFrame:
    """Every stock-data row with its ticker's whole-year first and last close,
    lowest low, highest high and mean volume.

    The ticker-year values are written once as a reliable checkpoint and
    counted. Up to ``max_broadcast_rows`` rows they are broadcast, so the
    daily rows are annotated where they are read and never shuffled; beyond
    that both sides are shuffled by ticker and year, and adaptive execution
    splits an oversized ticker-year. ``method='window'`` uses window
    functions over each ticker-year instead.
    """
    from stockpile.operators.prepare import prepare_stock_data

    stock = prepare_stock_data(prices, listings)
    if method == "window":
        return annotate_with_windows(stock)
    year_values = listed_summary(prices, listings).select(
        "ticker",
        "year",
        F.col("first_close").alias("year_first_close"),
        F.col("last_close").alias("year_last_close"),
        F.col("min_price").alias("year_min_price"),
        F.col("max_price").alias("year_max_price"),
        F.col("avg_volume").alias("year_avg_volume"),
    ).checkpoint()
    if year_values.count() <= max_broadcast_rows:
        year_values = F.broadcast(year_values)
    daily = stock.withColumn("year", year_of("date"))
    return daily.join(year_values, ["ticker", "year"], "inner").select(*ANNOTATION_COLUMNS)


def order_by_stock(df: DataFrame) -> DataFrame:
    """Report order of job 1: ticker, then year, ascending."""
    return df.orderBy("ticker", "year")


_PCT = "round((last_close - first_close) / nullif(first_close, 0) * 100, 2) + 0.0"

YEARLY_STATS_SQL = (
    "WITH " + SUMMARY_CTE + f"""
SELECT ticker, name, year, {_PCT} AS percentage_change,
       min_price, max_price, avg_volume FROM summary
"""
)

YEARLY_STATS_ROUNDED_SQL = (
    "WITH " + SUMMARY_CTE + f"""
SELECT ticker, name, year, {_PCT} AS percentage_change,
       round(min_price, 2) + 0.0 AS min_price, round(max_price, 2) + 0.0 AS max_price,
       round(avg_volume, 2) + 0.0 AS avg_volume FROM summary
"""
)

STOCK_HISTORY_SQL = (
    "WITH " + SUMMARY_CTE + f"""
SELECT ticker, name,
  list({{'year': year, 'percentage_change': {_PCT}, 'min_price': min_price,
        'max_price': max_price, 'avg_volume': avg_volume}} ORDER BY year) AS history
FROM summary GROUP BY ticker, name
"""
)

STOCK_HISTORY_SINCE_SQL = f"""
SELECT start_year, ticker, name, [x FOR x IN history IF x.year >= start_year] AS history
FROM ({STOCK_HISTORY_SQL}), (VALUES (1970), (2000)) starts(start_year)
WHERE len([x FOR x IN history IF x.year >= start_year]) > 0
"""

DAILY_WITH_YEAR_STATS_SQL = (
    "WITH " + SUMMARY_CTE + """
SELECT s.ticker, s.open, s.close, s.low, s.high, s.volume, s.date, s.exchange, s.name,
       s.sector, s.industry, s.year,
       y.first_close AS year_first_close, y.last_close AS year_last_close,
       y.min_price AS year_min_price, y.max_price AS year_max_price,
       y.avg_volume AS year_avg_volume
FROM stock s JOIN summary y ON s.ticker = y.ticker AND s.year = y.year
"""
)
