"""Exact sums against Python's own decimal arithmetic, on made-up prices of every size."""

import datetime as dt
from decimal import Decimal, localcontext

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpile.functions.exact import band, combined, in_band
from stockpile.operators import industry, summary
from stockpile.schemas import LISTINGS, PRICES


def total(rows, *sums):
    parts = rows.withColumns({f"{c}_band": band(c) for c in rows.columns if c != "k"})
    names = [c for c in rows.columns if c != "k"]
    parts = parts.groupBy("k", *[f"{c}_band" for c in names]).agg(*[F.sum(in_band(c)).alias(f"{c}_sum") for c in names])
    parts = parts.groupBy("k").agg(F.collect_list(F.struct(*parts.columns)).alias("parts"))
    return {r["k"]: r["x"] for r in parts.select("k", combined("parts", *sums).alias("x")).collect()}


def test_sums_of_any_size(spark):
    rng = np.random.default_rng(1)
    value = lambda low, high: float(f"{rng.uniform(-9, 9):.16e}") * 10.0 ** int(rng.integers(low, high))
    rows = [(k, value(*((-3, 9) if k % 2 else (-300, 300)))) for k in range(40) for _ in range(30)]
    rows += [(100, 0.1), (100, 0.2), (101, None), (102, float("nan")), (102, float("inf")), (102, 5e-324), (103, 1.7e308), (104, -0.0)]
    rows += [(105, x) for x in (1e9, 999999999.9999999, 0.001, 0.0009999999999999998, 1e21, 1e-19, -1e21)]
    expected = {}
    with localcontext(prec=700):
        for k, x in rows:
            if x is not None and np.isfinite(x):
                expected[k] = expected.get(k, Decimal(0)) + Decimal(repr(x))
    frame = spark.createDataFrame(rows, "k int, x double")
    found = total(frame.repartition(7), ("x_band", "x_sum", 1))
    assert found == total(frame.repartition(3, "x"), ("x_band", "x_sum", 1))
    assert found.pop(101) is None
    assert {k: float(x) for k, x in expected.items()} == pytest.approx(found, rel=1e-14)
    assert found[100] == 0.3 and found[102] == 5e-324


@pytest.mark.parametrize("scale", [1e21, 1.0, 1e-19])
def test_industry_change_of_any_size(spark, scale):
    day = lambda n: dt.date(2010, 1, n)
    bars = [("A", 2.0, 4), ("A", 3.0, 5), ("B", 6.0, 4), ("B", 7.0, 6)]
    rows = [(t, c * scale, c * scale, c, c, c, 1, day(n)) for t, c, n in bars]
    listed = spark.createDataFrame([(t, "NYSE", t, "S", "I") for t in "AB"], LISTINGS)
    prices = spark.createDataFrame(rows, PRICES)
    assert industry.industry_report(prices, listed).first()["industry_change"] == 25.0
    assert industry.industry_report(prices, listed, "open_close").first()["industry_change"] == 0.0
    sums = {r["ticker"]: r["sum_close"] for r in summary.ticker_year_summary(prices, listed).collect()}
    assert sums == {"A": pytest.approx(5 * scale), "B": pytest.approx(13 * scale)}
