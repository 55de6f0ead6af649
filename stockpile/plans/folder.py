"""Named queries over a folder holding the library's Parquet tables.

Each function takes a SparkSession and the folder, reads the tables it
needs and returns a lazy DataFrame (jobs that must write first do so and
return what they wrote). Scratch outputs go to a fresh folder under the
session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpile import storage
from stockpile.operators import (
    feed,
    history,
    industry,
    listings,
    pairs,
    prepare,
    profiling,
    reports,
    sampling,
    summary,
    trends,
    yearly,
)
from stockpile.operators.ordering import in_order
from stockpile.plans import jobs, refresh
from stockpile.sources import read_listings, read_price_feed, read_prices, read_stock_lines, sinks, text
from stockpile.sources.export import read_stock_data
from stockpile.sources.export import load_stock_lines as _load_lines
from stockpile.sources.export import stock_lines_quarantine as _quarantine
from stockpile.sources.tables import table_path


def _pl(spark: SparkSession, folder: str):
    return read_prices(spark, folder), read_listings(spark, folder)


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    held_out = storage.fresh_dir(spark, "held-out-listings")
    return listings.clean_listings(read_listings(spark, folder), held_out)


def listing_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return listings.listing_conflicts(read_listings(spark, folder))


def prepare_stock_data(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the stock data, and write it as text and Parquet."""
    out = storage.fresh_dir(spark, "prepare-stock-data")
    return jobs.prepare_stock_data_job(spark, table_path(folder, "daily_prices"), table_path(folder, "listings"), out)


def unlisted_prices(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.unlisted_prices(*_pl(spark, folder))


def conflicting_closes(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.conflicting_closes(read_prices(spark, folder))


def ticker_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary.ticker_year_summary(*_pl(spark, folder))


def yearly_stats(spark: SparkSession, folder: str) -> DataFrame:
    return yearly.yearly_stats(*_pl(spark, folder))


def yearly_stats_rounded(spark: SparkSession, folder: str) -> DataFrame:
    return yearly.yearly_stats(*_pl(spark, folder), round_prices=True)


def stock_history(spark: SparkSession, folder: str) -> DataFrame:
    return yearly.stock_history(*_pl(spark, folder))


def daily_with_year_stats(spark: SparkSession, folder: str) -> DataFrame:
    return yearly.daily_with_year_stats(*_pl(spark, folder))


def industry_report(spark: SparkSession, folder: str) -> DataFrame:
    return industry.industry_report(*_pl(spark, folder))


def industry_report_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The industry report by sector and industry, latest year first, also written as tab-separated text."""
    ranked = industry.ranked_by_year(industry.industry_report(*_pl(spark, folder)))
    sinks.write_delimited(in_order(ranked, "rank"), storage.fresh_dir(spark, "industry-report-by-year"), sep="\t")
    return ranked


def industry_report_open_close(spark: SparkSession, folder: str) -> DataFrame:
    return industry.industry_report(*_pl(spark, folder), method="open_close")


def yearly_changes(spark: SparkSession, folder: str) -> DataFrame:
    return trends.yearly_changes(*_pl(spark, folder))


def yearly_range_changes(spark: SparkSession, folder: str) -> DataFrame:
    return trends.yearly_range_changes(*_pl(spark, folder))


def trend_windows(spark: SparkSession, folder: str) -> DataFrame:
    return trends.trend_windows(*_pl(spark, folder))


def valid_year_runs(spark: SparkSession, folder: str) -> DataFrame:
    return trends.valid_year_runs(*_pl(spark, folder))


def shared_trends(spark: SparkSession, folder: str) -> DataFrame:
    return trends.shared_trends(*_pl(spark, folder))


def shared_trends_by_name(spark: SparkSession, folder: str) -> DataFrame:
    return trends.shared_trends(*_pl(spark, folder), label="name")


def shared_trends_whole_percent(spark: SparkSession, folder: str) -> DataFrame:
    return trends.shared_trends(*_pl(spark, folder), digits=0)


def shared_trends_range(spark: SparkSession, folder: str) -> DataFrame:
    return trends.shared_trends(*_pl(spark, folder), digits=None, min_obs=1, metric="range")


def shared_trend_runs(spark: SparkSession, folder: str) -> DataFrame:
    return trends.shared_trend_runs(*_pl(spark, folder))


def _as_report(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Write report lines as one text file and return them from there, in order."""
    out = storage.fresh_dir(spark, "report")
    sinks.write_report(lines, out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def yearly_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _as_report(spark, reports.yearly_report_lines(yearly.yearly_stats(*_pl(spark, folder))))


def industry_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _as_report(spark, reports.industry_report_lines(industry.industry_report(*_pl(spark, folder))))


def trend_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _as_report(spark, reports.trend_report_lines(trends.shared_trends(*_pl(spark, folder))))


def preview_yearly_stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.preview_yearly_stats(yearly.yearly_stats(*_pl(spark, folder)))


def preview_industry_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.preview_industry_report(industry.industry_report(*_pl(spark, folder)))


def preview_shared_trends(spark: SparkSession, folder: str) -> DataFrame:
    return reports.preview_shared_trends(trends.shared_trends(*_pl(spark, folder)))


def load_stock_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the export once, and write its typed rows and its quarantined lines."""
    out = storage.fresh_dir(spark, "stock-lines")
    return jobs.load_stock_lines_job(spark, table_path(folder, "stock_lines"), out)


def stock_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return _quarantine(read_stock_lines(spark, folder))


def yearly_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    out = storage.fresh_dir(spark, "yearly-stats-job")
    return jobs.yearly_stats_job(spark, table_path(folder, "stock_lines"), out)


def industry_report_job(spark: SparkSession, folder: str) -> DataFrame:
    out = storage.fresh_dir(spark, "industry-report-job")
    return jobs.industry_report_job(spark, table_path(folder, "stock_lines"), out)


def stock_vs_industry(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.stock_vs_industry_job(spark, *_pl(spark, folder), storage.fresh_dir(spark, "result-tables"))


def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.clean_prices(read_prices(spark, folder), storage.fresh_dir(spark, "judged-prices"))


def stock_history_since(spark: SparkSession, folder: str) -> DataFrame:
    """Histories from the first year of the prices and from the first year that trends are sought in."""
    return yearly.stock_history_since(*_pl(spark, folder), (1970, trends.TREND_START))


def restated_yearly_stats(spark: SparkSession, folder: str) -> DataFrame:
    out = storage.fresh_dir(spark, "settled-feed")
    return refresh.restated_yearly_stats(spark, *_pl(spark, folder), read_price_feed(spark, folder), out)


def shared_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    out = storage.fresh_dir(spark, "shared-trends-job")
    return jobs.shared_trends_job(spark, table_path(folder, "stock_lines"), out)


def _raw_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {"daily_prices": read_prices(spark, folder), "listings": read_listings(spark, folder)}


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_columns(_raw_tables(spark, folder))


def profile_values(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_values(_raw_tables(spark, folder))


def profile_overview(spark: SparkSession, folder: str) -> DataFrame:
    tables = dict(
        _raw_tables(spark, folder),
        stock_lines=read_stock_lines(spark, folder),
        price_feed=read_price_feed(spark, folder),
    )
    return profiling.profile_overview(tables)


def approx_profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_profile_columns(_raw_tables(spark, folder))


def profile_stock_data(spark: SparkSession, folder: str) -> DataFrame:
    rows = _load_lines(read_stock_lines(spark, folder)).drop("source_file", "line_no")
    return profiling.profile_columns({"stock_data": rows})


RESIZE_SEED = 20240513


def resize_half(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.resize_dataset(prepare.prepare_stock_data(*_pl(spark, folder)), 0.5, RESIZE_SEED)


def resize_one_and_half(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.resize_dataset(prepare.prepare_stock_data(*_pl(spark, folder)), 1.5, RESIZE_SEED)


def resize_double(spark: SparkSession, folder: str) -> DataFrame:
    return sampling.resize_dataset(prepare.prepare_stock_data(*_pl(spark, folder)), 2.0, RESIZE_SEED)


def prices_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prices as the raw comma-separated file and read them back."""
    path = storage.fresh_dir(spark, "prices-csv")
    sinks.write_delimited(read_prices(spark, folder), path, sep=",")
    return text.read_prices_csv(spark, path)


def listings_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the listings as comma-separated text and read them back."""
    path = storage.fresh_dir(spark, "listings-csv")
    sinks.write_delimited(read_listings(spark, folder), path, sep=",")
    return text.read_listings_csv(spark, path)


def stock_data_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stock data as the semicolon job input and read it back with
    the export parser."""
    path = storage.fresh_dir(spark, "stock-data")
    sinks.write_delimited(prepare.prepare_stock_data(*_pl(spark, folder)), path, sep=";")
    return read_stock_data(spark, path)


def feed_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return feed.restatements(read_price_feed(spark, folder))


def feed_late_bars(spark: SparkSession, folder: str) -> DataFrame:
    return feed.late_bars(read_price_feed(spark, folder))


def refresh_industry_report(spark: SparkSession, folder: str) -> DataFrame:
    out = storage.fresh_dir(spark, "industry-report")
    return refresh.refresh_industry_report(spark, *_pl(spark, folder), read_price_feed(spark, folder), out)


def refresh_shared_trends(spark: SparkSession, folder: str) -> DataFrame:
    out = storage.fresh_dir(spark, "shared-trends")
    return refresh.refresh_shared_trends(spark, *_pl(spark, folder), read_price_feed(spark, folder), out)


def refresh_all_reports(spark: SparkSession, folder: str) -> DataFrame:
    out = storage.fresh_dir(spark, "all-reports")
    return refresh.refresh_all_reports(spark, *_pl(spark, folder), read_price_feed(spark, folder), out)


def _merged_table(spark: SparkSession, folder: str) -> str:
    """A price table of its own with the folder's history and feed."""
    table = storage.fresh_dir(spark, "merged-prices")
    refresh.write_price_table(read_prices(spark, folder), table)
    refresh.upsert_feed(spark, table, read_price_feed(spark, folder))
    return table


def price_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.read_price_versions(spark, _merged_table(spark, folder))


def history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return history.history_gaps(refresh.read_price_table(spark, _merged_table(spark, folder)))


def industry_index(spark: SparkSession, folder: str) -> DataFrame:
    return history.industry_index(clean_prices(spark, folder), listings.clean_listings(read_listings(spark, folder)))


def price_twins(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.price_twins(read_prices(spark, folder))


def similar_stocks(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.similar_stocks(read_prices(spark, folder))


def run_all_jobs(spark: SparkSession, folder: str) -> DataFrame:
    out = storage.fresh_dir(spark, "all-jobs")
    return jobs.run_all_jobs(spark, table_path(folder, "daily_prices"), table_path(folder, "listings"), out)


def scaling_runs(spark: SparkSession, folder: str) -> DataFrame:
    out = storage.fresh_dir(spark, "scaling-runs")
    return jobs.scaling_runs(spark, prepare.prepare_stock_data(*_pl(spark, folder)), out)
