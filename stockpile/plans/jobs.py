"""End-to-end jobs: read, validate, compute, write.

Inputs and outputs are paths given by the caller. Every output is written
with overwrite semantics, so a rerun replaces the previous run's files.
Parsed rows are written once and read back, which also cuts the lineage:
a lost executor re-reads the written table instead of re-parsing the text.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpile.operators.industry import industry_report_from_summary, stock_vs_industry
from stockpile.operators.listings import clean_listings
from stockpile.operators.prepare import prepare_stock_data
from stockpile.operators.reports import industry_report_lines, trend_report_lines, yearly_report_lines
from stockpile.operators.summary import aggregate_ticker_years, listed_summary
from stockpile.operators.trends import TREND_START, shared_trends_from_summary
from stockpile.operators.yearly import yearly_stats_from_summary
from stockpile.schemas import LISTINGS, PRICES, STOCK_COLUMNS
from stockpile.sources.export import split_export
from stockpile.sources.records import read_lines as read_text_lines, read_records
from stockpile.sources.sinks import publish, unpublish, write_delimited, write_parquet, write_report
from stockpile.sources.text import split_csv


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Export lines as ``(source_file, line_no, line)``, from a Parquet table of
    lines or from the text files themselves."""
    if fmt == "parquet":
        return spark.read.parquet(path).select("source_file", "line_no", "line")
    if fmt == "text":
        return read_text_lines(spark, path)
    raise ValueError(f"unknown format {fmt!r}")


def prepare_stock_data_job(
    spark: SparkSession, prices_path: str, listings_path: str, output_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Preparation end to end: writes tickers with conflicting listings to
    ``held_out_listings``, the stock data as semicolon-separated text with a
    header to ``stock_data/text`` and as Parquet to ``stock_data/parquet``.
    Returns the rows of the Parquet files; the text reads back to the same ones
    with :func:`stockpile.sources.export.read_stock_data`.

    With ``fmt='csv'`` the inputs are the raw comma-separated files; lines
    that don't fit the declared columns are quarantined under ``raw_prices``
    and ``raw_listings``."""
    if fmt == "csv":
        prices = split_csv(spark, prices_path, PRICES, f"{output_dir}/raw_prices")
        listings = split_csv(spark, listings_path, LISTINGS, f"{output_dir}/raw_listings")
    elif fmt == "parquet":
        prices, listings = spark.read.parquet(prices_path), spark.read.parquet(listings_path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    stock = prepare_stock_data(prices, listings, held_out_path=f"{output_dir}/held_out_listings")
    write_parquet(stock, f"{output_dir}/stock_data/parquet")
    stock = spark.read.parquet(f"{output_dir}/stock_data/parquet")
    write_delimited(stock, f"{output_dir}/stock_data/text")
    return stock


def load_stock_lines_job(spark: SparkSession, input_path: str, output_dir: str, fmt: str = "parquet") -> DataFrame:
    """Parse the raw export once into ``parsed/status=valid`` (typed rows) and
    ``parsed/status=malformed`` (quarantined lines with their reason)."""
    rows, _ = split_export(read_lines(spark, input_path, fmt), f"{output_dir}/parsed")
    return rows


def load_export_records_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Like :func:`load_stock_lines_job` for text files whose quoted fields may
    hold line breaks. A malformed record is quarantined whole, and an empty
    field without quotes is NULL."""
    rows, _ = split_export(read_records(spark, input_path), f"{output_dir}/parsed", missing_text=True)
    return rows.select(*STOCK_COLUMNS)


def _export_summary(rows: DataFrame, min_year: int | None = None) -> DataFrame:
    """Ticker-year measures of export rows; no listing is joined, so the
    name is the smallest one among the ticker-year's rows."""
    return aggregate_ticker_years(rows, min_year, labels=("name",))


def yearly_stats_job(spark: SparkSession, input_path: str, output_dir: str, fmt: str = "parquet") -> DataFrame:
    """Job 1 from the raw export; writes parsed rows, the quarantine, the
    statistics as Parquet and the tab-separated report (one file)."""
    rows, _ = split_export(read_lines(spark, input_path, fmt), f"{output_dir}/parsed")
    stats = yearly_stats_from_summary(_export_summary(rows))
    write_parquet(stats, f"{output_dir}/yearly_stats")
    stats = spark.read.parquet(f"{output_dir}/yearly_stats")
    write_report(yearly_report_lines(stats), f"{output_dir}/report")
    return stats


def industry_report_job(spark: SparkSession, input_path: str, output_dir: str, fmt: str = "parquet") -> DataFrame:
    """Job 2 from the raw export; writes parsed rows, the quarantine, the
    report as Parquet and as one text file. A stock counts towards each
    industry with the lines that name it."""
    rows, _ = split_export(read_lines(spark, input_path, fmt), f"{output_dir}/parsed")
    rows = rows.where("sector IS NOT NULL AND industry IS NOT NULL")
    summary = aggregate_ticker_years(rows, labels=("name",), within=("sector", "industry"))
    write_parquet(industry_report_from_summary(summary), f"{output_dir}/industry_report")
    report = spark.read.parquet(f"{output_dir}/industry_report")
    write_report(industry_report_lines(report), f"{output_dir}/report")
    return report


def shared_trends_job(spark: SparkSession, input_path: str, output_dir: str, fmt: str = "parquet") -> DataFrame:
    """Job 3 from the raw export; writes the quarantine, the groups as Parquet
    with their arrays, and the bracketed-list report (one file)."""
    rows, _ = split_export(read_lines(spark, input_path, fmt), f"{output_dir}/parsed")
    trends = shared_trends_from_summary(_export_summary(rows, TREND_START))
    write_parquet(trends, f"{output_dir}/shared_trends")
    trends = spark.read.parquet(f"{output_dir}/shared_trends")
    write_report(trend_report_lines(trends), f"{output_dir}/report")
    return trends


JOB_NAMES = ("yearly_stats", "industry_report", "shared_trends")


def run_jobs_on_stock(spark: SparkSession, stock: DataFrame, output_dir: str, jobs=JOB_NAMES) -> dict[str, DataFrame]:
    """Run jobs 1 to 3 on prepared stock data, writing each result as Parquet
    and as its report file; returns the written results."""
    out: dict[str, DataFrame] = {}
    for job in jobs:
        if job == "yearly_stats":
            summary = _stock_summary(stock)
            res, lines = yearly_stats_from_summary(summary), yearly_report_lines
        elif job == "industry_report":
            summary = _stock_summary(stock)
            res, lines = industry_report_from_summary(summary), industry_report_lines
        elif job == "shared_trends":
            summary = _stock_summary(stock, TREND_START)
            res, lines = shared_trends_from_summary(summary), trend_report_lines
        else:
            raise ValueError(f"unknown job {job!r}")
        write_parquet(res, f"{output_dir}/{job}/parquet")
        res = spark.read.parquet(f"{output_dir}/{job}/parquet")
        write_report(lines(res), f"{output_dir}/{job}/report")
        out[job] = res
    return out


def _stock_summary(stock: DataFrame, min_year: int | None = None) -> DataFrame:
    """Measures of prepared stock rows; listing columns are constant per
    ticker, so they are taken once per ticker-year after aggregation."""
    return aggregate_ticker_years(stock, min_year, labels=("name", "sector", "industry"))


def time_jobs(spark: SparkSession, stock: DataFrame, output_dir: str) -> list[tuple[str, float, int]]:
    """Run each job on ``stock`` and return ``(job, seconds, rows)``."""
    timings = []
    for job in JOB_NAMES:
        t0 = time.perf_counter()
        res = run_jobs_on_stock(spark, stock, output_dir, jobs=(job,))[job]
        timings.append((job, time.perf_counter() - t0, res.count()))
    return timings


def save_result_tables(spark: SparkSession, prices: DataFrame, listings: DataFrame, output_dir: str) -> None:
    """Save the results of jobs 1 to 3 and the clean listings as SQL tables that stay after the run.

    The tables are ``yearly_stats``, ``industry_report``, ``shared_trends``
    and ``clean_listings``; a later run replaces them.
    """
    write_parquet(listed_summary(prices, listings), f"{output_dir}/ticker_years")
    summary = spark.read.parquet(f"{output_dir}/ticker_years")
    results = {
        "clean_listings": clean_listings(listings),
        "yearly_stats": yearly_stats_from_summary(summary),
        "industry_report": industry_report_from_summary(summary),
        "shared_trends": shared_trends_from_summary(summary.where(F.col("year") >= TREND_START)),
    }
    for name, rows in results.items():
        write_parquet(rows, f"{output_dir}/{name}")
        publish(spark, name, f"{output_dir}/{name}")


def remove_result_tables(spark: SparkSession) -> None:
    """Remove the tables that :func:`save_result_tables` made; their files stay."""
    for name in ("clean_listings", *JOB_NAMES):
        unpublish(spark, name)


def stock_vs_industry_job(spark: SparkSession, prices: DataFrame, listings: DataFrame, output_dir: str) -> DataFrame:
    """Each stock's yearly change beside its industry's, answered from the saved result tables."""
    save_result_tables(spark, prices, listings, output_dir)
    return stock_vs_industry(*map(spark.table, ("yearly_stats", "clean_listings", "industry_report")))


__all__ = [
    "JOB_NAMES",
    "industry_report_job",
    "load_stock_lines_job",
    "remove_result_tables",
    "save_result_tables",
    "stock_vs_industry_job",
    "prepare_stock_data_job",
    "prepare_stock_data",
    "read_lines",
    "run_jobs_on_stock",
    "shared_trends_job",
    "time_jobs",
    "yearly_stats_job",
]


def run_all_jobs(
    spark: SparkSession,
    prices_path: str,
    listings_path: str,
    output_dir: str,
    resume: bool = True,
    fmt: str = "parquet",
) -> DataFrame:
    """The full run: prepare the stock data once, from Parquet or CSV files, then jobs 1 to 3.

    Writes the prepared data (semicolon text with a header, and Parquet), the
    held-out listings, and each job's Parquet result and report, and publishes
    the stock data and the results as SQL tables. The file ``_progress`` lists
    the finished steps: with ``resume``, a run that follows a stopped one goes
    on after them. A run that follows a complete one starts afresh, and every
    output is replaced. Returns (job, rows).
    """
    from stockpile import storage

    progress = f"{output_dir}/_progress"
    done = (storage.read_text_file(spark, progress) or "").split() if resume else []
    if "complete" in done:
        done = []

    def finished(step: str) -> None:
        done.append(step)
        storage.write_text_file(spark, progress, " ".join(done))

    if "prepare" not in done:
        storage.write_text_file(spark, progress, "")
        prepare_stock_data_job(spark, prices_path, listings_path, output_dir, fmt)
        finished("prepare")
    stock = spark.read.parquet(f"{output_dir}/stock_data/parquet")
    publish(spark, "stock_data", f"{output_dir}/stock_data/parquet")
    counts = []
    for job in JOB_NAMES:
        if job not in done:
            run_jobs_on_stock(spark, stock, output_dir, jobs=(job,))
            finished(job)
        publish(spark, job, f"{output_dir}/{job}/parquet")
        counts.append((job, spark.table(job).count()))
    finished("complete")
    return spark.createDataFrame(counts, "job string, rows bigint")


def scaling_runs(
    spark: SparkSession, stock: DataFrame, output_dir: str, factors=(0.5, 1.0, 1.5, 2.0), seed: int = 1
) -> DataFrame:
    """Time jobs 1 to 3 on the stock data resized to each factor.

    Each resized input is written once, so the timings measure the jobs and
    not the resizing. The stock data itself is written first, and the other
    sizes are drawn from there. Returns (percent, job, seconds, input_rows, rows).
    """
    from stockpile.operators.sampling import resized

    whole = f"{output_dir}/input_100"
    write_parquet(stock, whole)
    others = resized(spark.read.parquet(whole), [factor for factor in factors if factor != 1.0], seed)
    rows = []
    for factor in factors:
        path = f"{output_dir}/input_{int(factor * 100)}"
        if factor != 1.0:
            write_parquet(next(others), path)
        sized = spark.read.parquet(path)
        n_in = sized.count()
        for job, seconds, n_out in time_jobs(spark, sized, f"{output_dir}/runs_{int(factor * 100)}"):
            rows.append((int(factor * 100), job, float(seconds), n_in, n_out))
    return spark.createDataFrame(rows, "percent int, job string, seconds double, input_rows bigint, rows bigint")
