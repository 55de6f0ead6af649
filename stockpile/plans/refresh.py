"""Bringing stored prices and job results up to date with the price feed.

The feed is settled to one standing bar per stock-day, merged into the
history, and only the results it can change are recomputed: the industry-years whose member stocks got
a new or restated bar, and the trend windows that contain a touched
stock-year. Results are published as versions (see
:class:`stockpile.storage.VersionedOutputs`), all or nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile.functions import within_years, year_of
from stockpile.operators.feed import FEED_UPSERT_PRICES_SQL, PRICE_COLUMNS, distinct_records, latest_bars, merge_bars, merge_counts
from stockpile.operators.history import bar_versions
from stockpile.operators.industry import INDUSTRY_REPORT_SQL, REPORT_COLUMNS, industry_report_from_summary
from stockpile.operators.listings import clean_listings
from stockpile.operators.summary import listed_summary
from stockpile.operators.trends import (
    SHARED_TRENDS_SQL,
    TREND_START,
    group_by_pattern,
    shared_trends_from_summary,
    trend_windows_from_changes,
    yearly_changes_from_summary,
)
from stockpile.operators.yearly import YEARLY_STATS_SQL, yearly_stats, yearly_stats_from_summary
from stockpile.schemas import PRICE_FEED
from stockpile.storage import ChangeLog, VersionedOutputs


def write_price_table(prices: DataFrame, path: str) -> None:
    """Start a price table: the history, partitioned by year, to which merges add their bars."""
    prices.select(*PRICE_COLUMNS).withColumn("year", year_of("date")).write.partitionBy("year").parquet(
        f"{path}/history"
    )


def _merged_records(spark: SparkSession, path: str) -> DataFrame:
    """The feed records of all complete merges."""
    merges = ChangeLog(spark, path)
    if merges.current() is None:
        return spark.createDataFrame([], PRICE_FEED)
    return merges.all_rows("records").select(*PRICE_FEED.names)


def read_price_table(spark: SparkSession, path: str) -> DataFrame:
    """The history, with the bars that stand after all complete merges."""
    history = spark.read.parquet(f"{path}/history").select(*PRICE_COLUMNS)
    return merge_bars(history, latest_bars(_merged_records(spark, path)))


def read_price_versions(spark: SparkSession, path: str) -> DataFrame:
    """All versions of all bars; see :func:`stockpile.operators.history.standing_at` for a past state."""
    return bar_versions(spark.read.parquet(f"{path}/history"), _merged_records(spark, path))


def upsert_feed(spark: SparkSession, table_path: str, feed: DataFrame) -> dict[str, int]:
    """Merge feed records into the price table, all or nothing.

    A merge writes only the records that the table doesn't have yet, and the
    inserted and replaced stock-day counts, which it returns; then the table's
    pointer moves on to it. The history and earlier merges are never rewritten,
    so a stop at any time leaves the table as it was, and a rerun repeats the
    same writes. Which bar stands depends on the records alone, so parts of a
    feed may be merged in any order and more than once.
    """
    merges = ChangeLog(spark, table_path)
    n = (merges.current() or 0) + 1
    years = [r.y for r in feed.select(year_of("date").alias("y")).distinct().collect()]
    if not years:
        return {"inserted": 0, "replaced": 0}
    known = _merged_records(spark, table_path).where(within_years("date", years)).select("ticker", "date", "feed_id")
    new = distinct_records(feed.select(*PRICE_FEED.names)).join(known, ["ticker", "date", "feed_id"], "left_anti")
    merges.write("records", n, new.select(*PRICE_FEED.names))
    stored = read_price_table(spark, table_path).where(within_years("date", years))
    merges.write("counts", n, merge_counts(stored, feed.select("ticker", "date").distinct()))
    counts = merges.rows_of("counts", n).first()
    merges.commit(n)
    return {"inserted": int(counts.inserted or 0), "replaced": int(counts.replaced or 0)}


def _touched_ticker_years(latest: DataFrame) -> DataFrame:
    return latest.select("ticker", year_of("date").alias("year")).distinct()


def _rows_for(prices: DataFrame, latest: DataFrame, ticker_years: DataFrame) -> DataFrame:
    """Merged daily rows of the given ticker-years only; other calendar years aren't read."""
    years = [r.year for r in ticker_years.select("year").distinct().collect()]
    p = prices.where(within_years("date", years)).withColumn("year", year_of("date")).join(ticker_years, ["ticker", "year"], "left_semi")
    b = latest.withColumn("year", year_of("date")).join(ticker_years, ["ticker", "year"], "left_semi")
    return merge_bars(p.select(*PRICE_COLUMNS), b)


def restated_yearly_stats(
    spark: SparkSession, prices: DataFrame, listings: DataFrame, feed: DataFrame, out_dir: str
) -> DataFrame:
    """The stock-years that a merge of the feed adds or changes in job 1, with old and new values.

    Only stock-years with a bar in the feed are computed, before and after the
    merge. The settled feed is written to ``out_dir`` first.
    """
    latest_bars(feed).write.mode("overwrite").parquet(out_dir)
    latest = spark.read.parquet(out_dir)
    touched = _touched_ticker_years(latest)
    values = ["percentage_change", "min_price", "max_price", "avg_volume"]

    def stats(bars: DataFrame, prefix: str) -> DataFrame:
        found = yearly_stats(_rows_for(prices, bars, touched), listings)
        return found.select("ticker", "name", "year", *[F.col(v).alias(f"{prefix}_{v}") for v in values])

    old = stats(latest.where(F.lit(False)), "old").drop("name").withColumn("stored", F.lit(True))
    both = stats(latest, "new").join(old, ["ticker", "year"], "left")
    differs = F.col("stored").isNull()
    for v in values:
        differs = differs | ~F.col(f"old_{v}").eqNullSafe(F.col(f"new_{v}"))
    status = F.when(F.col("stored").isNull(), "new").otherwise("changed").alias("status")
    pairs = [f"{age}_{v}" for v in values for age in ("old", "new")]
    return both.where(differs).select("ticker", "name", "year", status, *pairs)


def _feed_so_far(outputs: VersionedOutputs, feed: DataFrame) -> DataFrame:
    """The feed with all records of earlier refreshes; each version adds only its own."""
    now = outputs.current() + 1
    outputs.write("feed", now, feed.select(*PRICE_FEED.names))
    return feed.sparkSession.read.parquet(*[outputs.path("feed", version) for version in range(1, now + 1)])


def refresh_industry_report(
    spark: SparkSession, prices: DataFrame, listings: DataFrame, feed: DataFrame, out_base: str
) -> DataFrame:
    """Job 2's report, built on the history, then brought up to date with each feed it is given."""
    outputs = VersionedOutputs(spark, out_base)
    if outputs.current() is None:
        outputs.publish(0, {"report": industry_report_from_summary(listed_summary(prices, listings))})
    last = outputs.current()
    latest = latest_bars(_feed_so_far(outputs, feed))
    clean = clean_listings(listings).where(F.col("sector").isNotNull() & F.col("industry").isNotNull())
    touched = (
        _touched_ticker_years(feed)
        .join(clean.select("ticker", "sector", "industry"), "ticker")
        .select("sector", "industry", "year")
        .distinct()
    )
    needed = clean.select("ticker", "sector", "industry").join(touched, ["sector", "industry"]).select(
        "ticker", "year"
    )
    fresh = industry_report_from_summary(listed_summary(_rows_for(prices, latest, needed), listings))
    fresh = fresh.join(touched, ["sector", "industry", "year"], "left_semi")
    old = outputs.read("report", last)
    report = old.join(touched, ["sector", "industry", "year"], "left_anti").select(*old.columns).unionByName(fresh)
    outputs.publish(last + 1, {"report": report})
    return outputs.read("report")


def _windows_of(prices: DataFrame, listings: DataFrame) -> DataFrame:
    changes = yearly_changes_from_summary(listed_summary(prices, listings, TREND_START))
    return trend_windows_from_changes(changes.select("ticker", "year", "change"))


def refresh_shared_trends(
    spark: SparkSession, prices: DataFrame, listings: DataFrame, feed: DataFrame, out_base: str, length: int = 3
) -> DataFrame:
    """Job 3's groups, built on the history and then refreshed with the feed:
    only windows containing a touched stock-year are recomputed, and only
    the patterns those windows held or now hold are regrouped."""
    outputs = VersionedOutputs(spark, out_base)
    if outputs.current() is None:
        outputs.write("windows", 0, _windows_of(prices, listings))
        outputs.write("groups", 0, group_by_pattern(outputs.read("windows", 0)))
        outputs.commit(0)
    last = outputs.current()
    in_scope = F.col("date") >= F.lit(f"{TREND_START}-01-01").cast("date")
    latest = latest_bars(_feed_so_far(outputs, feed)).where(in_scope)
    touched = _touched_ticker_years(feed.where(in_scope))
    starts = touched.select(
        "ticker", F.explode(F.sequence(F.col("year") - (length - 1), F.col("year"))).alias("start_year")
    ).distinct()
    around = touched.select(
        "ticker", F.explode(F.sequence(F.col("year") - (length - 1), F.col("year") + (length - 1))).alias("year")
    ).distinct()
    rows = _rows_for(prices, latest, around)
    fresh = _windows_of(rows, listings).join(starts, ["ticker", "start_year"], "left_semi")
    old_windows = outputs.read("windows", last)
    gone = old_windows.join(starts, ["ticker", "start_year"], "left_semi")
    windows = (
        old_windows.join(starts, ["ticker", "start_year"], "left_anti").select(*old_windows.columns).unionByName(fresh)
    )
    patterns = gone.select("years", "changes").unionByName(fresh.select("years", "changes")).distinct()
    outputs.write("windows", last + 1, windows)
    windows = outputs.read("windows", last + 1)
    regrouped = group_by_pattern(windows.join(patterns, ["years", "changes"], "left_semi"))
    old_groups = outputs.read("groups", last)
    groups = (
        old_groups.join(patterns, ["years", "changes"], "left_anti").select(*old_groups.columns).unionByName(regrouped)
    )
    outputs.write("groups", last + 1, groups)
    outputs.commit(last + 1)
    return outputs.read("groups")


REPORTS = {
    "yearly_stats": (yearly_stats_from_summary, ["ticker", "year"]),
    "industry_report": (industry_report_from_summary, ["sector", "industry", "year"]),
    "shared_trends": (
        lambda summary: shared_trends_from_summary(summary.where(F.col("year") >= TREND_START)), ["years", "changes"],
    ),
}


def report_changes(job: str, old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row that counts a report's rows before and after, and those added, removed and changed."""
    values = [c for c in new.columns if c not in keys]
    row = lambda df, name: df.select(*keys, F.struct(*values).alias(name))
    both = row(old, "old").join(row(new, "new"), keys, "full")
    had, has = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.agg(
        F.count_if(had).alias("rows_before"), F.count_if(has).alias("rows_after"), F.count_if(has & ~had).alias("added"),
        F.count_if(had & ~has).alias("removed"), F.count_if(had & has & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"),
    ).select(F.lit(job).alias("job"), "*")


def refresh_all_reports(
    spark: SparkSession, prices: DataFrame, listings: DataFrame, feed: DataFrame, out_base: str
) -> DataFrame:
    """Merge a feed and bring the reports of jobs 1 to 3 up to date with it, all published as one version.

    The first run publishes the reports on the history alone. A version holds
    the standing bars of all feeds so far, the summary by ticker and year, the
    three reports, and ``changes``, which counts what each report gained, lost
    and changed and is returned. All reports come from the summary, of which
    only stock-years with a bar in the new feed are computed again.
    """
    outputs = VersionedOutputs(spark, out_base)

    def write_reports(version: int) -> None:
        summary = outputs.read("ticker_years", version)
        for job, (report, _) in REPORTS.items():
            outputs.write(job, version, report(summary))

    if outputs.current() is None:
        outputs.write("ticker_years", 0, listed_summary(prices, listings))
        write_reports(0)
        outputs.commit(0)
    last = outputs.current()
    now = last + 1
    outputs.write("bars", now, latest_bars(_feed_so_far(outputs, feed)))
    touched = _touched_ticker_years(outputs.read("feed", now))
    fresh = listed_summary(_rows_for(prices, outputs.read("bars", now), touched), listings)
    kept = outputs.read("ticker_years", last).join(touched, ["ticker", "year"], "left_anti")
    outputs.write("ticker_years", now, kept.unionByName(fresh))
    write_reports(now)
    changes = None
    for job, (_, keys) in REPORTS.items():
        row = report_changes(job, outputs.read(job, last), outputs.read(job, now), keys)
        changes = row if changes is None else changes.unionByName(row)
    outputs.write("changes", now, changes)
    outputs.commit(now)
    return outputs.read("changes")


def _on_merged(sql: str) -> str:
    body = sql.strip()
    return (
        "WITH merged_prices AS (" + FEED_UPSERT_PRICES_SQL + "), "
        + body[len("WITH "):].replace("FROM daily_prices p", "FROM merged_prices p")
    )


# DuckDB SQL for the refreshed results: jobs 2 and 3 on the merged history.
REFRESH_INDUSTRY_REPORT_SQL, REFRESH_SHARED_TRENDS_SQL = _on_merged(INDUSTRY_REPORT_SQL), _on_merged(SHARED_TRENDS_SQL)

RESTATED_YEARLY_STATS_SQL = f"""
SELECT n.ticker, n.name, n.year, CASE WHEN o.ticker IS NULL THEN 'new' ELSE 'changed' END AS status,
  o.percentage_change AS old_percentage_change, n.percentage_change AS new_percentage_change,
  o.min_price AS old_min_price, n.min_price AS new_min_price,
  o.max_price AS old_max_price, n.max_price AS new_max_price,
  o.avg_volume AS old_avg_volume, n.avg_volume AS new_avg_volume
FROM ({_on_merged(YEARLY_STATS_SQL)}) n LEFT JOIN ({YEARLY_STATS_SQL}) o ON o.ticker = n.ticker AND o.year = n.year
WHERE o.ticker IS NULL
  OR (o.percentage_change, o.min_price, o.max_price, o.avg_volume)
     IS DISTINCT FROM (n.percentage_change, n.min_price, n.max_price, n.avg_volume)
"""

def _changes_sql(job: str, old: str, new: str, keys: list[str], values: list[str]) -> str:
    on = " AND ".join(f"o.{k} = n.{k}" for k in keys)
    row = lambda side: "(" + ", ".join(f"{side}.{v}" for v in values) + ")"
    return f"""
SELECT '{job}' AS job, count(o.{keys[0]}) AS rows_before, count(n.{keys[0]}) AS rows_after,
  count(*) FILTER (WHERE o.{keys[0]} IS NULL) AS added, count(*) FILTER (WHERE n.{keys[0]} IS NULL) AS removed,
  count(*) FILTER (WHERE o.{keys[0]} IS NOT NULL AND n.{keys[0]} IS NOT NULL
    AND {row("o")} IS DISTINCT FROM {row("n")}) AS changed
FROM ({old}) o FULL JOIN ({new}) n ON {on}
"""


REFRESH_ALL_REPORTS_SQL = " UNION ALL ".join(
    [
        _changes_sql(
            "yearly_stats", YEARLY_STATS_SQL, _on_merged(YEARLY_STATS_SQL), ["ticker", "year"],
            ["name", "percentage_change", "min_price", "max_price", "avg_volume"],
        ),
        _changes_sql(
            "industry_report", INDUSTRY_REPORT_SQL, REFRESH_INDUSTRY_REPORT_SQL, ["sector", "industry", "year"],
            REPORT_COLUMNS[3:],
        ),
        _changes_sql("shared_trends", SHARED_TRENDS_SQL, REFRESH_SHARED_TRENDS_SQL, ["years", "changes"], ["members"]),
    ]
)
