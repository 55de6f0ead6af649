"""Job 3: groups of stocks with identical yearly changes over consecutive years.

The yearly changes come from the ticker-year summary of rows dated 2000 or
later. Consecutive-year patterns come from ``lead`` over each ticker's years
(at most one row per calendar year, so a window partition stays small), and
stocks sharing a pattern are grouped by ``(years, changes)``. A pattern's
member list is bounded by the number of tickers, and ``collect_list`` is
combined in every task before the shuffle.

Longest shared runs: a group of stocks over a span is reported unless the
same group also shares a strictly longer span containing it. Because adding
years can only split a group or drop stocks from it, a longer span with the
same members exists exactly when the span extended by one year, at either
end, still has the same members. That turns the containment test into a
``lag`` and a ``lead`` over candidates with the same members and the same
end (or start) year; no pairs of spans are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpile.functions import pct_change, rounded
from stockpile.operators.summary import SUMMARY_CTE, aggregate_ticker_years, listed_summary
from stockpile.storage import fresh_dir

TREND_START = 2000


def yearly_changes_from_summary(
    summary: DataFrame, digits: int | None = 1, min_obs: int = 3, metric: str = "first_last"
) -> DataFrame:
    """Valid ticker-years and their change.

    ``metric='first_last'`` measures first to last close; ``'range'`` the
    lowest to the highest close. ``digits=None`` leaves the change unrounded.
    A year is valid with at least ``min_obs`` non-NULL closes and a non-zero
    start price.
    """
    if metric == "first_last":
        start, end = F.col("first_close"), F.col("last_close")
    elif metric == "range":
        start, end = F.col("min_close"), F.col("max_close")
    else:
        raise ValueError(f"unknown metric {metric!r}")
    change = pct_change(start, end)
    if digits is not None:
        change = rounded(change, digits)
    keep = (F.col("n_obs") >= min_obs) & start.isNotNull() & (start != 0)
    cols = [
        F.col("ticker"),
        F.col("year").cast("int").alias("year"),
        change.alias("change"),
        F.col("n_obs"),
    ]
    if "name" in summary.columns:
        cols.append(F.col("name"))
    return summary.where(keep).select(*cols)


def trend_summary(prices: DataFrame, listings: DataFrame, min_year: int = TREND_START) -> DataFrame:
    return listed_summary(prices, listings, min_year)


def yearly_changes(prices: DataFrame, listings: DataFrame, digits: int | None = 1, min_obs: int = 3) -> DataFrame:
    return yearly_changes_from_summary(trend_summary(prices, listings), digits, min_obs).select(
        "ticker", "year", "change", "n_obs"
    )


def yearly_range_changes(prices: DataFrame, listings: DataFrame) -> DataFrame:
    return yearly_changes_from_summary(
        trend_summary(prices, listings), digits=None, min_obs=1, metric="range"
    ).select("ticker", "year", "change", "n_obs")


def _with_islands(changes: DataFrame) -> DataFrame:
    """Tag each valid ticker-year with its run of consecutive years (``grp``)."""
    w = Window.partitionBy("ticker").orderBy("year")
    return changes.withColumn("grp", F.col("year") - F.row_number().over(w))


def trend_windows_from_changes(changes: DataFrame, length: int = 3) -> DataFrame:
    """Every overlapping span of ``length`` consecutive valid years per ticker."""
    w = Window.partitionBy("ticker").orderBy("year")
    ahead = changes
    for k in range(1, length):
        ahead = ahead.withColumn(f"_y{k}", F.lead("year", k).over(w)).withColumn(
            f"_c{k}", F.lead("change", k).over(w)
        )
    last = F.col(f"_y{length - 1}") if length > 1 else F.col("year")
    out = ahead.where(last == F.col("year") + (length - 1))
    extra = [c for c in ("name", "grp") if c in changes.columns]
    return out.select(
        "ticker",
        F.col("year").alias("start_year"),
        F.array("change", *[f"_c{k}" for k in range(1, length)]).alias("changes"),
        F.sequence(F.col("year"), F.col("year") + (length - 1)).alias("years"),
        *extra,
    )


def trend_windows(prices: DataFrame, listings: DataFrame, length: int = 3) -> DataFrame:
    changes = yearly_changes_from_summary(trend_summary(prices, listings)).select(
        "ticker", "year", "change"
    )
    return trend_windows_from_changes(changes, length)


def group_by_pattern(windows: DataFrame, min_members: int = 2, label: str = "ticker") -> DataFrame:
    """Stocks with identical ``(years, changes)``; ``label`` picks what is shown
    in ``members`` while stocks are still counted by ticker."""
    return (
        windows.groupBy("years", "changes")
        .agg(
            F.array_sort(F.collect_list(label)).alias("members"),
            F.count(F.lit(1)).alias("_n"),
        )
        .where(F.col("_n") >= min_members)
        .select("members", "changes", "years")
    )


def shared_trends_from_summary(
    summary: DataFrame,
    length: int = 3,
    digits: int | None = 1,
    min_obs: int = 3,
    min_members: int = 2,
    metric: str = "first_last",
    label: str = "ticker",
) -> DataFrame:
    changes = yearly_changes_from_summary(summary, digits, min_obs, metric)
    return group_by_pattern(trend_windows_from_changes(changes, length), min_members, label)


def shared_trends(
    prices: DataFrame,
    listings: DataFrame,
    min_year: int = TREND_START,
    length: int = 3,
    digits: int | None = 1,
    min_obs: int = 3,
    min_members: int = 2,
    metric: str = "first_last",
    label: str = "ticker",
) -> DataFrame:
    """Job 3 on the stock data."""
    return shared_trends_from_summary(
        trend_summary(prices, listings, min_year), length, digits, min_obs, min_members, metric, label
    )


def valid_year_runs_from_changes(changes: DataFrame, min_length: int = 3) -> DataFrame:
    """Maximal runs of at least ``min_length`` consecutive valid years per ticker."""
    isl = _with_islands(changes)
    return _runs_of(isl, min_length).select("ticker", "first_year", "last_year", "changes")


def _runs_of(islands: DataFrame, min_length: int) -> DataFrame:
    runs = islands.groupBy("ticker", "grp").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.array_sort(F.collect_list(F.struct("year", "change"))).alias("_s"),
    )
    return runs.where(F.col("last_year") - F.col("first_year") + 1 >= min_length).select(
        "ticker", "grp", "first_year", "last_year", F.transform("_s", lambda x: x["change"]).alias("changes")
    )


def valid_year_runs(prices: DataFrame, listings: DataFrame, min_length: int = 3) -> DataFrame:
    changes = yearly_changes_from_summary(trend_summary(prices, listings)).select(
        "ticker", "year", "change"
    )
    return valid_year_runs_from_changes(changes, min_length)


def shared_trend_runs_from_changes(
    changes: DataFrame, min_length: int = 3, min_members: int = 2
) -> DataFrame:
    """Each group's longest shared spans of at least ``min_length`` years."""
    isl = _with_islands(changes.select("ticker", "year", "change"))
    windows = trend_windows_from_changes(isl, min_length)
    shared_patterns = (
        windows.groupBy("years", "changes")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_members)
        .select("years", "changes")
    )
    # Only a ticker whose first min_length years of a span are shared can be in a
    # shared span, so spans are enumerated from shared windows only.
    starts = windows.join(shared_patterns, ["years", "changes"], "left_semi").select(
        "ticker", "grp", F.col("start_year").alias("s")
    )
    runs = _runs_of(isl, min_length)
    spans = starts.join(runs, ["ticker", "grp"], "inner").select(
        "ticker",
        "s",
        F.explode(F.sequence(F.col("s") + (min_length - 1), F.col("last_year"))).alias("e"),
        "first_year",
        F.col("changes").alias("run_changes"),
    )
    spans = spans.select(
        "ticker",
        "s",
        "e",
        F.slice("run_changes", F.col("s") - F.col("first_year") + 1, F.col("e") - F.col("s") + 1).alias(
            "span_changes"
        ),
    )
    candidates = (
        spans.groupBy("s", "e", "span_changes")
        .agg(F.array_sort(F.collect_list("ticker")).alias("members"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= min_members)
        .select("members", "s", "e", "span_changes")
    )
    # (members, s - 1, e) is a candidate exactly when, in (e, s) order within the
    # members, the previous candidate has the same end and starts at s - 1;
    # likewise (members, s, e + 1) is the next one in (s, e) order. Both
    # windows share one partitioning by members, so one shuffle serves them.
    by_end = Window.partitionBy("members").orderBy("e", "s")
    by_start = Window.partitionBy("members").orderBy("s", "e")
    left = (F.lag("e").over(by_end) == F.col("e")) & (F.lag("s").over(by_end) == F.col("s") - 1)
    right = (F.lead("s").over(by_start) == F.col("s")) & (F.lead("e").over(by_start) == F.col("e") + 1)
    kept = (
        candidates.withColumn("_left", left)
        .withColumn("_right", right)
        .where(~F.coalesce(F.col("_left"), F.lit(False)) & ~F.coalesce(F.col("_right"), F.lit(False)))
    )
    return kept.select(
        "members",
        F.col("span_changes").alias("changes"),
        F.sequence(F.col("s"), F.col("e")).alias("years"),
    )


def trend_spans_from_changes(changes: DataFrame, min_length: int = 3) -> DataFrame:
    """Every span of at least ``min_length`` consecutive valid years per ticker,
    with its changes; a ticker with ``L`` consecutive years has at most
    ``(L - min_length + 1)(L - min_length + 2) / 2`` spans."""
    runs = _runs_of(_with_islands(changes.select("ticker", "year", "change")), min_length)
    starts = runs.select(
        "ticker", "first_year", "last_year", "changes",
        F.explode(F.sequence(F.col("first_year"), F.col("last_year") - (min_length - 1))).alias("s"),
    )
    spans = starts.select(
        "ticker", "s", "first_year", "changes",
        F.explode(F.sequence(F.col("s") + (min_length - 1), F.col("last_year"))).alias("e"),
    )
    return spans.select(
        "ticker",
        F.col("s").alias("first_year"),
        F.col("e").alias("last_year"),
        F.slice("changes", F.col("s") - F.col("first_year") + 1, F.col("e") - F.col("s") + 1).alias("changes"),
    )


def shared_trend_runs(
    prices: DataFrame,
    listings: DataFrame,
    min_length: int = 3,
    min_year: int = TREND_START,
    digits: int | None = 1,
    min_obs: int = 3,
    min_members: int = 2,
    metric: str = "first_last",
) -> DataFrame:
    """Job 3 as specified, three years or more: each group's longest shared runs.

    Several steps read the yearly changes, a small table, so they are written once.
    """
    summary = trend_summary(prices, listings, min_year)
    changes = yearly_changes_from_summary(summary, digits, min_obs, metric)
    path = fresh_dir(prices.sparkSession, "yearly-changes")
    changes.write.parquet(path)
    return shared_trend_runs_from_changes(prices.sparkSession.read.parquet(path), min_length, min_members)


def order_trends(df: DataFrame) -> DataFrame:
    """Report order of job 3: member list, then first year."""
    return df.orderBy("members", F.col("years")[0])


# DuckDB SQL used as an independent test. The trend CTE filters to 2000 on.
TREND_CTE = SUMMARY_CTE.replace(
    "FROM daily_prices p JOIN clean c ON p.ticker = c.ticker",
    "FROM daily_prices p JOIN clean c ON p.ticker = c.ticker WHERE p.date >= DATE '2000-01-01'",
)

_CHANGES = """
, changes AS (
  SELECT ticker, year, name,
         round((last_close - first_close) / first_close * 100, {digits}) + 0.0 AS change, n_obs
  FROM summary WHERE n_obs >= 3 AND first_close IS NOT NULL AND first_close <> 0
), win AS (
  SELECT a.ticker, a.name, a.year AS start_year, [a.change, b.change, c.change] AS changes,
         [a.year, a.year + 1, a.year + 2] AS years
  FROM changes a JOIN changes b ON a.ticker = b.ticker AND b.year = a.year + 1
                 JOIN changes c ON a.ticker = c.ticker AND c.year = a.year + 2
)
"""

YEARLY_CHANGES_SQL = "WITH " + TREND_CTE + _CHANGES.format(digits=1) + (
    " SELECT ticker, year, change, n_obs FROM changes"
)

TREND_WINDOWS_SQL = "WITH " + TREND_CTE + _CHANGES.format(digits=1) + (
    " SELECT ticker, start_year, changes, years FROM win"
)

SHARED_TRENDS_SQL = "WITH " + TREND_CTE + _CHANGES.format(digits=1) + """
SELECT list_sort(list(ticker)) AS members, changes, years
FROM win GROUP BY changes, years HAVING count(*) >= 2
"""

SHARED_TRENDS_WHOLE_PERCENT_SQL = "WITH " + TREND_CTE + _CHANGES.format(digits=0) + """
SELECT list_sort(list(ticker)) AS members, changes, years
FROM win GROUP BY changes, years HAVING count(*) >= 2
"""

SHARED_TRENDS_BY_NAME_SQL = "WITH " + TREND_CTE + _CHANGES.format(digits=1) + """
SELECT list_sort(list(name)) AS members, changes, years
FROM win GROUP BY changes, years HAVING count(*) >= 2
"""

YEARLY_RANGE_CHANGES_SQL = "WITH " + TREND_CTE + """
SELECT ticker, year, (max_close - min_close) / min_close * 100 AS change, n_obs
FROM summary WHERE min_close IS NOT NULL AND min_close <> 0
"""

SHARED_TRENDS_RANGE_SQL = "WITH " + TREND_CTE + """
, changes AS (
  SELECT ticker, year, (max_close - min_close) / min_close * 100 AS change
  FROM summary WHERE min_close IS NOT NULL AND min_close <> 0
), win AS (
  SELECT a.ticker, [a.change, b.change, c.change] AS changes, [a.year, a.year + 1, a.year + 2] AS years
  FROM changes a JOIN changes b ON a.ticker = b.ticker AND b.year = a.year + 1
                 JOIN changes c ON a.ticker = c.ticker AND c.year = a.year + 2
)
SELECT list_sort(list(ticker)) AS members, changes, years
FROM win GROUP BY changes, years HAVING count(*) >= 2
"""

VALID_YEAR_RUNS_SQL = "WITH " + TREND_CTE + _CHANGES.format(digits=1) + """
, isl AS (
  SELECT ticker, year, change, year - row_number() OVER (PARTITION BY ticker ORDER BY year) AS grp
  FROM changes
)
SELECT ticker, min(year) AS first_year, max(year) AS last_year, list(change ORDER BY year) AS changes
FROM isl GROUP BY ticker, grp HAVING max(year) - min(year) + 1 >= 3
"""

# Brute force over every span of three or more years: group, then drop groups
# with a strictly longer containing span of the same members.
SHARED_TREND_RUNS_SQL = "WITH " + TREND_CTE + _CHANGES.format(digits=1) + """
, isl AS (
  SELECT ticker, year, change, year - row_number() OVER (PARTITION BY ticker ORDER BY year) AS grp
  FROM changes
), runs AS (
  SELECT ticker, min(year) AS fy, max(year) AS ly, list(change ORDER BY year) AS ch
  FROM isl GROUP BY ticker, grp
), spans AS (
  SELECT ticker, s.s, e.e, ch[s.s - fy + 1 : e.e - fy + 1] AS sc
  FROM runs, LATERAL (SELECT unnest(range(fy, ly + 1)) AS s) s,
       LATERAL (SELECT unnest(range(s.s + 2, ly + 1)) AS e) e
), cand AS (
  SELECT list_sort(list(ticker)) AS members, s, e, sc FROM spans
  GROUP BY s, e, sc HAVING count(*) >= 2
)
SELECT a.members, a.sc AS changes, range(a.s, a.e + 1)::INTEGER[] AS years FROM cand a
WHERE NOT EXISTS (
  SELECT 1 FROM cand b WHERE b.members = a.members AND b.s <= a.s AND b.e >= a.e
    AND (b.e - b.s) > (a.e - a.s)
)
"""
