"""The merged history, its versions, gaps and indexes, against DuckDB; and merges in any order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockpile import storage
from stockpile.operators import feed, history
from stockpile.plans import folder as q
from stockpile.plans import refresh
from stockpile.schemas import PRICE_FEED, PRICES
from stockpile.sources import read_listings, read_price_feed, read_prices
from tests.compare import assert_same, rows_of_spark


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize(
    "query, sql",
    [
        (q.price_history_versions, history.PRICE_HISTORY_VERSIONS_SQL),
        (q.history_gaps, history.HISTORY_GAPS_SQL),
        (q.industry_index, history.INDUSTRY_INDEX_SQL),
        (q.refresh_all_reports, refresh.REFRESH_ALL_REPORTS_SQL),
    ],
)
def test_history_queries(spark, request, which, query, sql):
    con = request.getfixturevalue("con001" if which == "sf001" else "con_odd")
    assert_same(query(spark, request.getfixturevalue(which)), con, sql)


def test_parts_merge_in_any_order(spark, sf001, con001):
    prices, sent = read_prices(spark, sf001), read_price_feed(spark, sf001)
    parts = [sent.where(F.pmod(F.xxhash64("feed_id"), F.lit(3)) == i) for i in range(3)]
    table = storage.fresh_dir(spark, "test-any-order")
    refresh.write_price_table(prices, table)
    for i in (2, 0, 2, 1, 0):
        refresh.upsert_feed(spark, table, parts[i])
    assert_same(refresh.read_price_table(spark, table), con001, feed.FEED_UPSERT_PRICES_SQL)
    versions = refresh.read_price_versions(spark, table)
    assert_same(versions, con001, history.PRICE_HISTORY_VERSIONS_SQL)
    now = rows_of_spark(versions.where("valid_to IS NULL").select(*feed.PRICE_COLUMNS))
    assert now == rows_of_spark(refresh.read_price_table(spark, table))


def test_a_past_state_can_be_read(spark):
    # Made-up bars: one restated twice, the second time at the very moment of the first.
    day, at = dt.date(2018, 7, 2), [dt.datetime(2018, 7, d) for d in (3, 5)]
    bar = lambda close: (1.0, close, 1.0, 1.0, 1.0, 5)
    sent = [(i, "A", day, *bar(c), t) for i, c, t in ((1, 10.0, at[0]), (3, 12.0, at[1]), (2, 11.0, at[1]))]
    stored = spark.createDataFrame([("A", 1.0, 9.0, 1.0, 1.0, 1.0, 5, day)], PRICES)
    versions = history.bar_versions(stored, spark.createDataFrame(sent, PRICE_FEED)).cache()
    closes = [[r.close for r in history.standing_at(versions, t).collect()] for t in (dt.datetime(2018, 7, 1), *at)]
    assert closes == [[9.0], [10.0], [12.0]]


def test_reports_change_once(spark, sf001):
    tables, sent = (read_prices(spark, sf001), read_listings(spark, sf001)), read_price_feed(spark, sf001)
    out = storage.fresh_dir(spark, "test-all-reports")
    first = refresh.refresh_all_reports(spark, *tables, sent, out).collect()
    again = refresh.refresh_all_reports(spark, *tables, sent, out).collect()
    assert sum(r.added + r.changed for r in first) > 0
    assert all(r.rows_after == r.rows_before and r.added + r.removed + r.changed == 0 for r in again)
    assert all(r.rows_after == r.rows_before + r.added - r.removed for r in first)
