"""Cleaned prices, histories since a year, restated statistics, saved tables and raw CSV input."""

from decimal import Decimal

import pytest

from stockpile import storage
from stockpile.operators import industry, prepare, yearly
from stockpile.plans import folder as q
from stockpile.plans import jobs, refresh
from stockpile.sources import read_listings, read_prices, sinks
from tests.compare import assert_same, rows_of_spark
from tests.test_jobs import _first_last, _round, _valid_rows

CASES = {
    "clean_prices": (q.clean_prices, prepare.CLEAN_PRICES_SQL),
    "stock_history_since": (q.stock_history_since, yearly.STOCK_HISTORY_SINCE_SQL),
    "restated_yearly_stats": (q.restated_yearly_stats, refresh.RESTATED_YEARLY_STATS_SQL),
    "stock_vs_industry": (q.stock_vs_industry, industry.STOCK_VS_INDUSTRY_SQL),
}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, request, name, which):
    query, sql = CASES[name]
    con = request.getfixturevalue({"sf001": "con001", "odd": "con_odd"}[which])
    assert_same(query(spark, request.getfixturevalue(which)), con, sql)


def test_result_tables_stay_until_removed(spark, odd):
    for _ in range(2):
        q.stock_vs_industry(spark, odd)
    assert all(spark.table(name).count() for name in ("yearly_stats", "industry_report"))
    jobs.remove_result_tables(spark)
    assert not any(map(spark.catalog.tableExists, jobs.JOB_NAMES))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_preparation_from_csv_gives_the_same_rows(spark, request, which):
    folder = request.getfixturevalue(which)
    prices, listings = read_prices(spark, folder), read_listings(spark, folder)
    raw, out = storage.fresh_dir(spark, "test-raw"), storage.fresh_dir(spark, "test-prepared")
    sinks.write_delimited(prices, f"{raw}/prices", sep=",")
    sinks.write_delimited(listings, f"{raw}/listings", sep=",")
    got = jobs.prepare_stock_data_job(spark, f"{raw}/prices", f"{raw}/listings", out, fmt="csv")
    assert rows_of_spark(got, 12) == rows_of_spark(prepare.prepare_stock_data(prices, listings), 12)


def test_lines_that_do_not_fit_are_quarantined(spark):
    raw, out = storage.fresh_dir(spark, "test-bad"), storage.fresh_dir(spark, "test-split")
    # Lines made up for the test: a header, a good line, and one with too few fields.
    lines = ["ticker,exchange,name,sector,industry", 'A,NYSE,"Alpha, Inc",S,I', "B,NYSE"]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(raw)
    from stockpile.schemas import LISTINGS
    from stockpile.sources.text import split_csv

    assert [tuple(r) for r in split_csv(spark, raw, LISTINGS, out).collect()] == [("A", "NYSE", "Alpha, Inc", "S", "I")]
    assert [r.malformed_line for r in spark.read.parquet(out).where("status = 'malformed'").collect()] == ["B,NYSE"]


def _industry_report(rows):
    members = {}
    for ticker, _open, close, _low, _high, volume, day, _ex, name, sector, ind in rows:
        if sector is not None and ind is not None:
            group = members.setdefault((sector, ind, day.year), {})
            group.setdefault(ticker, []).append((day, close, volume, name))
    out = []
    for key, group in members.items():
        start = end = Decimal(0)
        gains, volumes, counted = [], [], False
        for ticker, bars in group.items():
            first, last = _first_last([(b[0], b[1]) for b in bars])
            name = min((b[3] for b in bars if b[3] is not None), default=None)
            if first is not None:
                start, end, counted = start + Decimal(repr(first)), end + Decimal(repr(last)), True
            if first:
                gains.append((-((last - first) / first * 100), ticker, name))
            traded = [b[2] for b in bars if b[2] is not None]
            if traded:
                volumes.append((-sum(traded), ticker, name))
        change = _round(float(end - start) / float(start) * 100, 2) if counted and start else None
        gain, volume = min(gains, default=None), min(volumes, default=None)
        out.append((
            *key, change,
            *((gain[1], gain[2], _round(-gain[0], 2)) if gain else (None,) * 3),
            *((volume[1], volume[2], -volume[0]) if volume else (None,) * 3),
        ))
    return sorted(out, key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_industry_report_job_matches_plain_python(spark, request, which):
    path = f"{request.getfixturevalue(which)}/stock_lines.parquet"
    out = storage.fresh_dir(spark, "test-industry-job")
    got = sorted((tuple(r) for r in jobs.industry_report_job(spark, path, out).collect()), key=repr)
    assert got == _industry_report(_valid_rows(spark.read.parquet(path)))
    assert spark.read.text(f"{out}/report").count() >= len(got)
