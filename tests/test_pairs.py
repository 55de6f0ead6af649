"""Pairs of stocks against a brute-force query over all of them, in one block and in many."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stockpile.operators import pairs
from stockpile.sources import read_prices
from tests.compare import assert_same, rows_of_spark

CASES = [(pairs.price_twins, pairs.PRICE_TWINS_SQL), (pairs.similar_stocks, pairs.SIMILAR_STOCKS_SQL)]


@pytest.mark.parametrize("size", [250, 3])
@pytest.mark.parametrize("query, sql", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_same_pairs_as_brute_force(spark, request, monkeypatch, which, query, sql, size):
    monkeypatch.setattr(pairs, "BLOCK_STOCKS", size)
    con = request.getfixturevalue("con001" if which == "sf001" else "con_odd")
    assert_same(query(read_prices(spark, request.getfixturevalue(which))), con, sql)


def _bars(spark, closes):
    """Made-up bars: per ticker, closes by the number of the day."""
    rows = [(t, c, c, c, c, 1, dt.date(2001, 1, 1) + dt.timedelta(n)) for t, by_day in closes.items()
            for n, c in by_day.items()]
    return spark.createDataFrame(
        rows, "ticker string, open double, close double, low double, high double, volume bigint, date date"
    )


def test_twins_need_99_percent_and_50_closes(spark):
    base = {n: 10.0 + n * 7 % 101 for n in range(200)}
    closes = {
        "A": base,
        "EVERY_3RD": {n: 2 * c for n, c in base.items() if n % 3 == 0},
        "OFF_2": {n: 4 * c + (n < 2) for n, c in base.items()},
        "OFF_3": {n: 4 * c + (n < 3) for n, c in base.items()},
        "FLAT": dict.fromkeys(base, 5.0),
        "SHORT": {n: c for n, c in base.items() if n < 49},
    }
    got = {(r.ticker_a, r.ticker_b): (r.common_days, r.matching_days, r.ratio)
           for r in pairs.price_twins(_bars(spark, closes)).collect()}
    assert got == {
        ("A", "EVERY_3RD"): (67, 67, 2.0),
        ("A", "OFF_2"): (200, 198, 4.0),
        ("OFF_2", "OFF_3"): (200, 199, 1.0),
    }


def test_no_stocks_have_no_pairs(spark, sf001):
    none = read_prices(spark, sf001).where(F.lit(False))
    assert rows_of_spark(pairs.price_twins(none)) == rows_of_spark(pairs.similar_stocks(none)) == []


def test_daily_closes_meet_only_where_a_fixed_ratio_is_possible(spark, monkeypatch):
    compared, with_closes = [], pairs._with_closes

    def spied(maybe, *rest):
        compared.extend(sorted(map(tuple, maybe.collect())))
        return with_closes(maybe, *rest)

    monkeypatch.setattr(pairs, "_with_closes", spied)
    closes = {f"S{k}": {n: 100.0 + n * (k + 7) % 101 for n in range(400)} for k in range(8)}
    closes["TWIN"] = {n: 4 * c for n, c in closes["S3"].items()}
    got = [(r.ticker_a, r.ticker_b, r.common_days) for r in pairs.price_twins(_bars(spark, closes)).collect()]
    assert compared == [("S3", "TWIN")]
    assert got == [("S3", "TWIN", 400)]
