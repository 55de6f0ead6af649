"""Laws that tie the queries together, checked on the odd tables."""

from pyspark.sql import functions as F

from stockpile.functions import pct_change
from stockpile.operators import trends, yearly
from stockpile.operators.summary import listed_summary
from stockpile.operators.trends import trend_spans_from_changes, yearly_changes_from_summary
from stockpile.sources import read_listings, read_prices
from tests.compare import rows_of_spark


def _pl(spark, folder):
    return read_prices(spark, folder), read_listings(spark, folder)


def test_window_annotation_equals_join(spark, odd):
    p, l = _pl(spark, odd)
    assert rows_of_spark(yearly.daily_with_year_stats(p, l, method="window")) == rows_of_spark(
        yearly.daily_with_year_stats(p, l)
    )


def test_collapsed_annotation_is_job1(spark, odd):
    p, l = _pl(spark, odd)
    assert rows_of_spark(yearly.collapse_annotated(yearly.daily_with_year_stats(p, l))) == rows_of_spark(
        yearly.yearly_stats(p, l)
    )


def test_exploded_history_is_job1(spark, odd):
    p, l = _pl(spark, odd)
    flat = yearly.stock_history(p, l).select("ticker", "name", F.inline("history"))
    assert rows_of_spark(flat) == rows_of_spark(yearly.yearly_stats(p, l))


def test_doubling_rows_keeps_job1(spark, odd):
    p, l = _pl(spark, odd)
    assert rows_of_spark(yearly.yearly_stats(p.unionByName(p), l)) == rows_of_spark(yearly.yearly_stats(p, l))


def test_windows_lie_in_runs_and_trends_in_longest_runs(spark, odd):
    p, l = _pl(spark, odd)
    runs = trends.valid_year_runs(p, l).collect()
    for w in trends.trend_windows(p, l).collect():
        inside = [r for r in runs if r.ticker == w.ticker and r.first_year <= w.start_year and w.start_year + 2 <= r.last_year]
        assert len(inside) == 1
    longest = [(tuple(r.members), set(r.years)) for r in trends.shared_trend_runs(p, l).collect()]
    for t in trends.shared_trends(p, l).collect():
        assert any(m == tuple(t.members) and set(t.years) <= ys for m, ys in longest)


def test_spans_count(spark, odd):
    p, l = _pl(spark, odd)
    changes = yearly_changes_from_summary(listed_summary(p, l, 2000))
    spans = trend_spans_from_changes(changes).collect()
    runs = trends.valid_year_runs(p, l).collect()
    expected = sum((r.last_year - r.first_year - 1) * (r.last_year - r.first_year) // 2 for r in runs)
    assert len(spans) == expected


def test_pct_change_on_zero(spark):
    df = spark.createDataFrame([(0.0, 5.0), (2.0, 3.0), (None, 1.0)], "a double, b double")
    got = [r[0] for r in df.select(pct_change("a", "b", on_zero=0.0)).collect()]
    assert got == [0.0, 50.0, None]
    assert [r[0] for r in df.select(pct_change("a", "b")).collect()] == [None, 50.0, None]


def test_annotation_without_broadcast_is_the_same(spark, odd):
    p, l = _pl(spark, odd)
    assert rows_of_spark(yearly.daily_with_year_stats(p, l, max_broadcast_rows=0)) == rows_of_spark(
        yearly.daily_with_year_stats(p, l)
    )
