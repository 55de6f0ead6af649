"""Small hand-computed cases for the three jobs (made-up tickers and prices)."""

import datetime as dt

from stockpile.operators import industry, trends, yearly
from stockpile.schemas import LISTINGS, PRICES

D = dt.date


def _prices(spark, rows):
    return spark.createDataFrame(
        [(t, o, c, c, lo, hi, v, d) for t, d, o, c, lo, hi, v in rows], PRICES
    ).orderBy("volume")


YEAR_ROWS = [
    ("AAA", D(2010, 1, 4), 9.0, 10.0, 8.0, 11.0, 100),
    ("AAA", D(2010, 6, 1), 28.0, 30.0, 27.0, 31.0, 100),
    ("AAA", D(2010, 12, 31), 12.0, 11.0, 10.0, 13.0, 100),
    ("MMM", D(2010, 1, 4), 20.0, 20.0, 19.0, 21.0, 10),
    ("MMM", D(2010, 12, 31), 29.0, 30.0, 28.0, 32.0, 20),
    ("ZZZ", D(2010, 3, 1), 70.0, 70.0, 69.0, 71.0, 5),
    ("ZZZ", D(2010, 12, 31), 64.0, 63.0, 62.0, 65.0, 5),
    ("NUL", D(2010, 1, 4), 1.0, 0.0, 0.0, 1.0, 3_000_000_000),
    ("NUL", D(2010, 12, 31), 4.0, 5.0, 4.0, 6.0, 1_000_000_000),
]
YEAR_LISTINGS = [
    ("AAA", "NYSE", "Alpha", "TECH", "CHIPS"),
    ("MMM", "NYSE", "Mid", "TECH", "CHIPS"),
    ("ZZZ", "NASDAQ", "Zed", "TECH", "CHIPS"),
    ("NUL", "NASDAQ", "Null Co", None, "N/A"),
]


def test_yearly_and_industry_case(spark):
    prices = _prices(spark, YEAR_ROWS)
    listings = spark.createDataFrame(YEAR_LISTINGS, LISTINGS)
    got = {r.ticker: r for r in yearly.yearly_stats(prices, listings).collect()}
    assert (got["AAA"].percentage_change, got["AAA"].min_price, got["AAA"].max_price, got["AAA"].avg_volume) == (
        10.0, 8.0, 31.0, 100.0)
    assert (got["MMM"].percentage_change, got["MMM"].avg_volume) == (50.0, 15.0)
    assert got["ZZZ"].percentage_change == -10.0
    assert got["NUL"].percentage_change is None and got["NUL"].avg_volume == 2_000_000_000.0
    (rep,) = industry.industry_report(prices, listings).collect()
    assert (rep.sector, rep.industry, rep.year, rep.industry_change) == ("TECH", "CHIPS", 2010, 4.0)
    assert (rep.top_gainer_ticker, rep.top_gainer_change) == ("MMM", 50.0)
    assert (rep.top_volume_ticker, rep.top_volume) == ("AAA", 300)
    (oc,) = industry.industry_report(prices, listings, method="open_close").collect()
    assert oc.industry_change == 0.86


def test_price_ties_on_one_day(spark):
    rows = [
        ("T", D(2011, 1, 3), 1.0, 5.0, 1.0, 1.0, 1),
        ("T", D(2011, 1, 3), 1.0, 4.0, 1.0, 1.0, 1),
        ("T", D(2011, 1, 3), 1.0, None, 1.0, 1.0, 1),
        ("T", D(2011, 12, 30), 1.0, 8.0, 1.0, 1.0, 1),
        ("T", D(2011, 12, 30), 1.0, 9.0, 1.0, 1.0, 1),
    ]
    listings = spark.createDataFrame([("T", "NYSE", "Tie", "S", "I")], LISTINGS)
    (r,) = yearly.yearly_stats(_prices(spark, rows), listings).collect()
    assert r.percentage_change == 125.0


# Yearly change per ticker and year; None means no rows that year.
TREND = {
    "A": {1999: 5, 2000: 10, 2001: -5, 2002: 20, 2003: 1, 2004: 2},
    "B": {1999: 5, 2000: 10.04, 2001: -5, 2002: 20, 2003: 1, 2004: 2},
    "C": {2000: 10, 2001: -5, 2002: 20, 2003: 7},
    "D": {2000: 10, 2001: -5, 2003: 20},
    "E": {2001: 10, 2002: -5, 2003: 20},
    "F": {2000: -0.04, 2001: 0, 2002: 0},
    "G": {2000: 0.04, 2001: 0, 2002: 0},
    "H": {2000: 10, 2001: -5, 2002: 20},
}


def _trend_prices(spark):
    rows = []
    for t, years in TREND.items():
        for y, ch in years.items():
            for m, close in ((1, 100.0), (6, 100.0), (12, 100.0 + ch)):
                if t == "H" and y == 2001 and m == 6:
                    continue
                rows.append((t, D(y, m, 15), close, close, close, close, 1))
    listings = spark.createDataFrame([(t, "NYSE", f"Co {t}", "S", "I") for t in TREND], LISTINGS)
    return _prices(spark, rows), listings


def _rows(df):
    return sorted((tuple(r.members), tuple(r.changes), tuple(r.years)) for r in df.collect())


def test_trend_case(spark):
    prices, listings = _trend_prices(spark)
    assert _rows(trends.shared_trends(prices, listings)) == sorted([
        (("A", "B"), (-5.0, 20.0, 1.0), (2001, 2002, 2003)),
        (("A", "B"), (20.0, 1.0, 2.0), (2002, 2003, 2004)),
        (("A", "B", "C"), (10.0, -5.0, 20.0), (2000, 2001, 2002)),
        (("F", "G"), (0.0, 0.0, 0.0), (2000, 2001, 2002)),
    ])
    assert _rows(trends.shared_trend_runs(prices, listings)) == sorted([
        (("A", "B"), (10.0, -5.0, 20.0, 1.0, 2.0), (2000, 2001, 2002, 2003, 2004)),
        (("A", "B", "C"), (10.0, -5.0, 20.0), (2000, 2001, 2002)),
        (("F", "G"), (0.0, 0.0, 0.0), (2000, 2001, 2002)),
    ])
    names = _rows(trends.shared_trends(prices, listings, label="name"))
    assert [len(m) for m, _, _ in names] == [2, 2, 3, 2]
