"""Each core query against independent DuckDB SQL, on the regular and the odd tables."""

import pytest

from stockpile.operators import industry, listings, prepare, summary, trends, yearly
from stockpile.sources import read_listings, read_prices
from tests.compare import assert_same

CASES = {
    "clean_listings": (lambda p, l: listings.clean_listings(l), listings.CLEAN_LISTINGS_SQL),
    "listing_conflicts": (lambda p, l: listings.listing_conflicts(l), listings.LISTING_CONFLICTS_SQL),
    "prepare_stock_data": (prepare.prepare_stock_data, prepare.PREPARE_STOCK_DATA_SQL),
    "unlisted_prices": (prepare.unlisted_prices, prepare.UNLISTED_PRICES_SQL),
    "conflicting_closes": (lambda p, l: prepare.conflicting_closes(p), prepare.CONFLICTING_CLOSES_SQL),
    "ticker_year_summary": (summary.ticker_year_summary, summary.TICKER_YEAR_SUMMARY_SQL),
    "yearly_stats": (yearly.yearly_stats, yearly.YEARLY_STATS_SQL),
    "yearly_stats_rounded": (
        lambda p, l: yearly.yearly_stats(p, l, round_prices=True),
        yearly.YEARLY_STATS_ROUNDED_SQL,
    ),
    "stock_history": (yearly.stock_history, yearly.STOCK_HISTORY_SQL),
    "daily_with_year_stats": (yearly.daily_with_year_stats, yearly.DAILY_WITH_YEAR_STATS_SQL),
    "industry_report": (industry.industry_report, industry.INDUSTRY_REPORT_SQL),
    "industry_report_open_close": (
        lambda p, l: industry.industry_report(p, l, "open_close"),
        industry.INDUSTRY_REPORT_OPEN_CLOSE_SQL,
    ),
    "yearly_changes": (trends.yearly_changes, trends.YEARLY_CHANGES_SQL),
    "yearly_range_changes": (trends.yearly_range_changes, trends.YEARLY_RANGE_CHANGES_SQL),
    "trend_windows": (trends.trend_windows, trends.TREND_WINDOWS_SQL),
    "valid_year_runs": (trends.valid_year_runs, trends.VALID_YEAR_RUNS_SQL),
    "shared_trends": (trends.shared_trends, trends.SHARED_TRENDS_SQL),
    "shared_trends_whole_percent": (
        lambda p, l: trends.shared_trends(p, l, digits=0),
        trends.SHARED_TRENDS_WHOLE_PERCENT_SQL,
    ),
    "shared_trends_by_name": (
        lambda p, l: trends.shared_trends(p, l, label="name"),
        trends.SHARED_TRENDS_BY_NAME_SQL,
    ),
    "shared_trends_range": (
        lambda p, l: trends.shared_trends(p, l, digits=None, min_obs=1, metric="range"),
        trends.SHARED_TRENDS_RANGE_SQL,
    ),
    "shared_trend_runs": (trends.shared_trend_runs, trends.SHARED_TREND_RUNS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sf001(spark, sf001, con001, name):
    fn, sql = CASES[name]
    assert_same(fn(read_prices(spark, sf001), read_listings(spark, sf001)), con001, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_odd(spark, odd, con_odd, name):
    fn, sql = CASES[name]
    assert_same(fn(read_prices(spark, odd), read_listings(spark, odd)), con_odd, sql)
