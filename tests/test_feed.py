"""Feed settling, merging and refreshing against DuckDB over the merged history."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from stockpile import storage
from stockpile.operators import feed
from stockpile.plans import refresh
from stockpile.schemas import PRICE_FEED
from stockpile.sources import read_listings, read_price_feed, read_prices
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feed_operators(spark, request, which):
    folder = request.getfixturevalue(which)
    con = request.getfixturevalue("con001" if which == "sf001" else "con_odd")
    pf, pr = read_price_feed(spark, folder), read_prices(spark, folder)
    assert_same(feed.latest_bars(pf), con, feed.FEED_LATEST_BARS_SQL)
    assert_same(feed.restatements(pf), con, feed.FEED_RESTATEMENTS_SQL)
    assert_same(feed.late_bars(pf), con, feed.FEED_LATE_BARS_SQL)
    assert_same(feed.merge_bars(pr, feed.latest_bars(pf)), con, feed.FEED_UPSERT_PRICES_SQL)


def test_latest_bar_rules(spark):
    # Made-up feed records: a re-send, a restatement with a NULL close, and a tie on received_at.
    t = dt.datetime.fromisoformat
    d = dt.date(2018, 7, 2)
    rows = [
        Row(feed_id=1, ticker="A", date=d, open=1.0, close=1.0, adj_close=1.0, low=1.0, high=1.0, volume=5,
            received_at=t("2018-07-02 21:00:00")),
        Row(feed_id=1, ticker="A", date=d, open=1.0, close=1.0, adj_close=1.0, low=1.0, high=1.0, volume=5,
            received_at=t("2018-07-02 21:00:00")),
        Row(feed_id=7, ticker="A", date=d, open=1.0, close=None, adj_close=None, low=1.0, high=1.0, volume=5,
            received_at=t("2018-07-05 09:00:00")),
        Row(feed_id=3, ticker="B", date=d, open=2.0, close=2.0, adj_close=2.0, low=2.0, high=2.0, volume=1,
            received_at=t("2018-07-02 22:00:00")),
        Row(feed_id=4, ticker="B", date=d, open=2.0, close=3.0, adj_close=3.0, low=2.0, high=3.0, volume=1,
            received_at=t("2018-07-02 22:00:00")),
    ]
    df = spark.createDataFrame(rows, PRICE_FEED)
    got = {r.ticker: r for r in feed.latest_bars(df).collect()}
    assert got["A"].feed_id == 7 and got["A"].close is None and got["A"].versions == 2
    assert got["B"].feed_id == 4 and got["B"].close == 3.0 and got["B"].versions == 2
    late = {r.feed_id: r for r in feed.late_bars(df).collect()}
    assert set(late) == {7} and late[7].lag_days == 3 and late[7].restated
    re = {r.ticker: r for r in feed.restatements(df).collect()}
    assert re["A"].changed and re["A"].first_close == 1.0 and re["A"].final_close is None
    assert re["B"].first_close == 2.0 and re["B"].final_close == 3.0


def test_upsert_in_place_is_idempotent(spark, sf001, con001):
    table = storage.fresh_dir(spark, "test-price-table")
    refresh.write_price_table(read_prices(spark, sf001), table)
    pf = read_price_feed(spark, sf001)
    first = refresh.upsert_feed(spark, table, pf)
    assert first["inserted"] > 0 and first["replaced"] > 0
    assert_same(refresh.read_price_table(spark, table), con001, feed.FEED_UPSERT_PRICES_SQL)
    again = refresh.upsert_feed(spark, table, pf)
    assert again == {"inserted": 0, "replaced": first["inserted"] + first["replaced"]}
    assert_same(refresh.read_price_table(spark, table), con001, feed.FEED_UPSERT_PRICES_SQL)


def test_upsert_in_parts_equals_at_once(spark, sf001, con001):
    table = storage.fresh_dir(spark, "test-price-parts")
    refresh.write_price_table(read_prices(spark, sf001), table)
    pf = read_price_feed(spark, sf001)
    cut = pf.agg(F.percentile_approx("feed_id", 0.5)).collect()[0][0]
    refresh.upsert_feed(spark, table, pf.where(F.col("feed_id") <= cut))
    refresh.upsert_feed(spark, table, pf.where(F.col("feed_id") > cut))
    assert_same(refresh.read_price_table(spark, table), con001, feed.FEED_UPSERT_PRICES_SQL)


def test_stopped_merge_leaves_the_table_as_it_was(spark, sf001, con001, monkeypatch):
    table = storage.fresh_dir(spark, "test-price-stop")
    prices, pf = read_prices(spark, sf001), read_price_feed(spark, sf001)
    refresh.write_price_table(prices, table)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(storage.ChangeLog, "commit", stop)
        with pytest.raises(RuntimeError):
            refresh.upsert_feed(spark, table, pf)
    assert refresh.read_price_table(spark, table).count() == prices.count()
    refresh.upsert_feed(spark, table, pf)
    assert_same(refresh.read_price_table(spark, table), con001, feed.FEED_UPSERT_PRICES_SQL)


def test_refresh_takes_every_feed(spark, sf001, con001):
    tables, pf = (read_prices(spark, sf001), read_listings(spark, sf001)), read_price_feed(spark, sf001)
    cut = pf.agg(F.percentile_approx("feed_id", 0.5)).collect()[0][0]
    parts = pf.where(F.col("feed_id") <= cut), pf.where(F.col("feed_id") > cut)
    industries, trends = (storage.fresh_dir(spark, f"test-refresh-parts-{i}") for i in range(2))
    for part in parts:
        report = refresh.refresh_industry_report(spark, *tables, part, industries)
        groups = refresh.refresh_shared_trends(spark, *tables, part, trends)
    assert_same(report, con001, refresh.REFRESH_INDUSTRY_REPORT_SQL)
    assert_same(groups, con001, refresh.REFRESH_SHARED_TRENDS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_refresh_equals_recompute(spark, request, which):
    folder = request.getfixturevalue(which)
    con = request.getfixturevalue("con001" if which == "sf001" else "con_odd")
    args = (read_prices(spark, folder), read_listings(spark, folder), read_price_feed(spark, folder))
    base = storage.fresh_dir(spark, "test-refresh-industry")
    assert_same(refresh.refresh_industry_report(spark, *args, base), con, refresh.REFRESH_INDUSTRY_REPORT_SQL)
    # The same feed again changes nothing.
    assert_same(refresh.refresh_industry_report(spark, *args, base), con, refresh.REFRESH_INDUSTRY_REPORT_SQL)
    base = storage.fresh_dir(spark, "test-refresh-trends")
    assert_same(refresh.refresh_shared_trends(spark, *args, base), con, refresh.REFRESH_SHARED_TRENDS_SQL)


def test_change_log_keeps_newest_committed_row(spark):
    log = storage.ChangeLog(spark, storage.fresh_dir(spark, "test-change-log"))
    schema = "k string, d date, v double"
    day = dt.date(2018, 1, 2)
    log.write("t", 0, spark.createDataFrame([("a", day, 1.0), ("b", day, 2.0)], schema))
    log.commit(0)
    log.write("t", 1, spark.createDataFrame([("a", day, 9.0)], schema))
    # A replay of batch 1 replaces what its first attempt wrote.
    log.write("t", 1, spark.createDataFrame([("a", day, None), ("c", day, 3.0)], schema))
    log.commit(1)
    log.write("t", 2, spark.createDataFrame([("b", day, 7.0)], schema))
    got = sorted(tuple(r) for r in log.read("t", ["k", "d"]).collect())
    assert got == [("a", day, None), ("b", day, 2.0), ("c", day, 3.0)]
    assert sorted(tuple(r) for r in log.read("t", ["k", "d"], batch=0).collect()) == [("a", day, 1.0), ("b", day, 2.0)]
    log.write("t", 3, spark.createDataFrame([], schema))
    log.commit(3)
    assert log.read("t", ["k", "d"], where=F.col("k") == "b").collect()[0].v == 7.0
