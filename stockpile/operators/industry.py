"""Job 2: per sector, industry and year, the industry's change and its two leaders.

Works on the ticker-year summary, one shuffle by ``(sector, industry, year)``
with partial aggregation. Leaders are the minimum of ``(-value, ticker, ...)``
pairs, so the largest value wins and equal values go to the lowest ticker;
no per-group sort or window is needed and a large industry is combined in
every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpile.functions import pct_change, rounded
from stockpile.functions.exact import band, combined, in_band
from stockpile.operators.listings import CLEAN_LISTINGS_SQL
from stockpile.operators.ordering import ranked
from stockpile.operators.summary import SUMMARY_CTE, listed_summary
from stockpile.operators.yearly import YEARLY_STATS_SQL

REPORT_COLUMNS = [
    "sector", "industry", "year", "industry_change",
    "top_gainer_ticker", "top_gainer_name", "top_gainer_change",
    "top_volume_ticker", "top_volume_name", "top_volume",
]


def industry_report_from_summary(summary: DataFrame, method: str = "first_last") -> DataFrame:
    """The report from a listed summary; ``method='open_close'`` measures the
    industry from its summed daily opens to its summed daily closes, for which
    the summary must hold ``price_sums``."""
    if method not in ("first_last", "open_close"):
        raise ValueError(f"unknown method {method!r}")
    s = summary.where(F.col("sector").isNotNull() & F.col("industry").isNotNull())
    both = F.col("first_close").isNotNull() & F.col("last_close").isNotNull()
    change = pct_change("first_close", "last_close")
    gainer = F.when(
        change.isNotNull(),
        F.struct((-change).alias("k"), F.col("ticker").alias("t"), F.col("name").alias("n"), change.alias("v")),
    )
    volume = F.when(
        F.col("total_volume").isNotNull(),
        F.struct(
            (-F.col("total_volume")).alias("k"),
            F.col("ticker").alias("t"),
            F.col("name").alias("n"),
            F.col("total_volume").alias("v"),
        ),
    )
    keys, fields = ["sector", "industry", "year"], ["start_band", "end_band", "start_sum", "end_sum"]
    leaders = [F.min("gainer").alias("gainer"), F.min("leader").alias("leader")]
    s = s.withColumns({"gainer": gainer, "leader": volume})
    if method == "first_last":
        closes = {"start": F.when(both, F.col("first_close")), "end": F.when(both, F.col("last_close"))}
        parts = s.withColumns(closes).select(
            *keys, "gainer", "leader", band("start").alias("start_band"), band("end").alias("end_band"),
            in_band("start").alias("start_sum"), in_band("end").alias("end_sum"),
        )
    else:
        parts = s.select(*keys, "gainer", "leader", F.inline("price_sums")).toDF(*keys, "gainer", "leader", *fields)
    parts = parts.groupBy(*keys, *fields[:2]).agg(*[F.sum(x).alias(x) for x in fields[2:]], *leaders)
    g = parts.groupBy(*keys).agg(F.collect_list(F.struct(*fields)).alias("parts"), *leaders)
    start, end = ("start_band", "start_sum"), ("end_band", "end_sum")
    industry_change = F.try_divide(combined("parts", (*end, 1), (*start, -1)), combined("parts", (*start, 1)))
    return g.select(
        "sector",
        "industry",
        F.col("year").cast("int").alias("year"),
        rounded(industry_change * F.lit(100.0), 2).alias("industry_change"),
        F.col("gainer.t").alias("top_gainer_ticker"),
        F.col("gainer.n").alias("top_gainer_name"),
        rounded(F.col("gainer.v"), 2).alias("top_gainer_change"),
        F.col("leader.t").alias("top_volume_ticker"),
        F.col("leader.n").alias("top_volume_name"),
        F.col("leader.v").cast("long").alias("top_volume"),
    )


def industry_report(prices: DataFrame, listings: DataFrame, method: str = "first_last") -> DataFrame:
    """Job 2 on the stock data."""
    summary = listed_summary(prices, listings, price_sums=method == "open_close")
    return industry_report_from_summary(summary, method)


def stock_vs_industry(stats: DataFrame, clean: DataFrame, report: DataFrame) -> DataFrame:
    """Each classified stock's yearly change, its industry's, and the difference in percentage points."""
    return (
        stats.join(clean.select("ticker", "sector", "industry"), "ticker")
        .join(report.select("sector", "industry", "year", "industry_change"), ["sector", "industry", "year"])
        .select(
            "ticker", "name", "sector", "industry", "year", "percentage_change", "industry_change",
            rounded(F.col("percentage_change") - F.col("industry_change"), 2).alias("difference"),
        )
    )


def order_report(df: DataFrame, by: str = "change") -> DataFrame:
    """Report order: sector, then industry change descending with NULLs last,
    then industry and year; ``by='year'`` gives sector, industry, year descending."""
    if by == "year":
        return df.orderBy("sector", "industry", F.desc("year"))
    return df.orderBy("sector", F.desc_nulls_last("industry_change"), "industry", "year")


def ranked_by_year(report: DataFrame) -> DataFrame:
    """The report with each row's ``rank`` by sector, industry and descending year."""
    return ranked(report, "sector", "industry", F.desc("year"))


_REPORT_TAIL = """
, members AS (
  SELECT *, (last_close - first_close) / nullif(first_close, 0) * 100 AS change
  FROM summary WHERE sector IS NOT NULL AND industry IS NOT NULL
), gain AS (
  SELECT sector, industry, year, ticker, name, change,
         row_number() OVER (PARTITION BY sector, industry, year ORDER BY change DESC, ticker) AS r
  FROM members WHERE change IS NOT NULL
), vol AS (
  SELECT sector, industry, year, ticker, name, total_volume,
         row_number() OVER (PARTITION BY sector, industry, year ORDER BY total_volume DESC, ticker) AS r
  FROM members WHERE total_volume IS NOT NULL
), ind AS (
  SELECT sector, industry, year, {change} AS industry_change
  FROM members GROUP BY sector, industry, year
)
SELECT ind.sector, ind.industry, ind.year, ind.industry_change,
       g.ticker AS top_gainer_ticker, g.name AS top_gainer_name,
       round(g.change, 2) + 0.0 AS top_gainer_change,
       v.ticker AS top_volume_ticker, v.name AS top_volume_name, v.total_volume AS top_volume
FROM ind
LEFT JOIN gain g ON g.sector = ind.sector AND g.industry = ind.industry AND g.year = ind.year AND g.r = 1
LEFT JOIN vol v ON v.sector = ind.sector AND v.industry = ind.industry AND v.year = ind.year AND v.r = 1
"""

_FIRST_LAST = (
    "round((sum(last_close) FILTER (WHERE first_close IS NOT NULL) - sum(first_close) "
    "FILTER (WHERE first_close IS NOT NULL)) / nullif(sum(first_close) FILTER (WHERE first_close "
    "IS NOT NULL), 0) * 100, 2) + 0.0"
)
_OPEN_CLOSE = "round((sum(sum_close) - sum(sum_open)) / nullif(sum(sum_open), 0) * 100, 2) + 0.0"

INDUSTRY_REPORT_SQL = "WITH " + SUMMARY_CTE + _REPORT_TAIL.format(change=_FIRST_LAST)
INDUSTRY_REPORT_OPEN_CLOSE_SQL = "WITH " + SUMMARY_CTE + _REPORT_TAIL.format(change=_OPEN_CLOSE)

INDUSTRY_REPORT_BY_YEAR_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sector, industry, year DESC) AS INTEGER) AS rank, *
FROM ({INDUSTRY_REPORT_SQL})
"""

STOCK_VS_INDUSTRY_SQL = f"""
SELECT s.ticker, s.name, c.sector, c.industry, s.year, s.percentage_change, r.industry_change,
  round(s.percentage_change - r.industry_change, 2) + 0.0 AS difference
FROM ({YEARLY_STATS_SQL}) s JOIN ({CLEAN_LISTINGS_SQL}) c ON c.ticker = s.ticker
JOIN ({INDUSTRY_REPORT_SQL}) r ON r.sector = c.sector AND r.industry = c.industry AND r.year = s.year
"""

__all__ = [
    "INDUSTRY_REPORT_BY_YEAR_SQL",
    "INDUSTRY_REPORT_OPEN_CLOSE_SQL",
    "INDUSTRY_REPORT_SQL",
    "REPORT_COLUMNS",
    "industry_report",
    "industry_report_from_summary",
    "STOCK_VS_INDUSTRY_SQL",
    "order_report",
    "ranked_by_year",
    "stock_vs_industry",
]
