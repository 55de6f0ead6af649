"""Profiles against DuckDB, exact-size resizing laws, and text round trips."""

import math
import uuid

import pytest
from pyspark.sql import functions as F

from stockpile.operators import prepare, profiling, reports, sampling
from stockpile.plans import folder as q
from stockpile.sources import read_listings, read_price_feed, read_prices, read_stock_lines, sinks
from tests.compare import assert_same


def _tables(spark, folder, all_four=False):
    t = {"daily_prices": read_prices(spark, folder), "listings": read_listings(spark, folder)}
    if all_four:
        t.update(stock_lines=read_stock_lines(spark, folder), price_feed=read_price_feed(spark, folder))
    return t


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profiles_match_duckdb(spark, request, which):
    folder = request.getfixturevalue(which)
    con = request.getfixturevalue("con001" if which == "sf001" else "con_odd")
    assert_same(profiling.profile_columns(_tables(spark, folder)), con, profiling.PROFILE_COLUMNS_SQL)
    assert_same(profiling.profile_values(_tables(spark, folder)), con, profiling.PROFILE_VALUES_SQL)
    assert_same(profiling.profile_overview(_tables(spark, folder, True)), con, profiling.PROFILE_OVERVIEW_SQL)


def test_approx_distinct_within_bound(spark, odd):
    exact = {(r.table_name, r.column_name): r.distinct_values
             for r in profiling.profile_columns(_tables(spark, odd)).collect()}
    for r in profiling.approx_profile_columns(_tables(spark, odd)).collect():
        e = exact[(r.table_name, r.column_name)]
        if e <= 1:
            assert r.approx_distinct == e
        else:
            assert abs(r.approx_distinct - e) <= 0.05 * e


def _stock(spark, folder):
    return prepare.prepare_stock_data(read_prices(spark, folder), read_listings(spark, folder))


def _multiset(df):
    out = {}
    for r in df.collect():
        k = tuple(r)
        out[k] = out.get(k, 0) + 1
    return out


@pytest.mark.parametrize("factor", [0.5, 1.5, 2.0])
def test_resize_exact_and_stable(spark, odd, factor):
    stock = _stock(spark, odd)
    n = stock.count()
    a = sampling.resize_dataset(stock, factor, seed=3)
    b = sampling.resize_dataset(stock.repartition(5).orderBy(F.rand(1)), factor, seed=3)
    ma, mb = _multiset(a), _multiset(b)
    assert sum(ma.values()) == math.floor(n * factor)
    assert ma == mb
    source = _multiset(stock)
    assert set(ma) <= set(source)
    if factor <= 1:
        assert all(c <= source[k] for k, c in ma.items())
    assert _multiset(sampling.resize_dataset(stock, factor, seed=4)) != ma


def test_repeated_row_is_indexed_in_chunks(spark):
    rows = [("HOT", 1.5, None)] * 250 + [("A", 2.0, 7), ("B", None, None), ("B", None, None), (None, 0.0, 1)]
    df = spark.createDataFrame(rows, "ticker string, close double, volume bigint")
    n = len(rows)

    def index(chunk_rows):
        got = sampling.indexed(df, seed=5, n_rows=n, chunk_rows=chunk_rows)
        return sorted((tuple(r) for r in got.select(*df.columns, "_occ", "_idx").collect()), key=repr)

    chunked, whole = index(7), index(10**6)
    assert chunked == whole
    assert sorted(r[-1] for r in chunked) == list(range(n))
    assert sorted(r[-2] for r in chunked if r[0] == "HOT") == list(range(1, 251))
    resized = sampling.upsample(df, 2 * n, seed=5)
    assert resized.count() == 2 * n
    assert set(map(tuple, resized.collect())) <= set(rows)


def test_resize_nine_rows(spark, sf001):
    nine = _stock(spark, sf001).orderBy("ticker", "date").limit(9)
    assert [sampling.resize_dataset(nine, f, 1).count() for f in (0.5, 1.5, 2.0)] == [4, 13, 18]


def test_draws_with_replacement_are_independent(spark, monkeypatch):
    """Counts per row spread around their means as those of independent draws do."""
    monkeypatch.setattr(sampling, "DRAW_ROWS", 8)
    monkeypatch.setattr(sampling, "REGION_BUCKETS", 3)
    monkeypatch.setattr(sampling, "CHUNK_ROWS", 15)
    copies = {i: 1 + i % 4 for i in range(24)} | {99: 60}
    df = spark.createDataFrame([(i,) for i, c in copies.items() for _ in range(c)], "id int").cache()
    total, n, seeds = sum(copies.values()), 600, range(12)
    chi, hot = 0.0, []
    for seed in seeds:
        drawn = {r["id"]: r["count"] for r in sampling.upsample(df, n, seed, total).groupBy("id").count().collect()}
        assert sum(drawn.values()) == n
        chi += sum((drawn.get(i, 0) - n * c / total) ** 2 / (n * c / total) for i, c in copies.items())
        hot.append(drawn[99])
    freedom = len(seeds) * (len(copies) - 1)
    assert abs(chi - freedom) < 4 * math.sqrt(2 * freedom)
    assert len(set(hot)) > 3
    share = 60 / total
    assert abs(sum(hot) - len(hot) * n * share) < 4 * math.sqrt(len(hot) * n * share * (1 - share))


def test_half_is_the_first_half_by_index_over_several_buckets(spark, odd, monkeypatch):
    monkeypatch.setattr(sampling, "BUCKET_ROWS", 40)
    stock = _stock(spark, odd).limit(301).cache()
    n = stock.count()
    first = sampling.indexed(stock, seed=3, n_rows=n).where(F.col("_idx") < n // 2).select(*stock.columns)
    assert _multiset(sampling.resize_dataset(stock, 0.5, seed=3)) == _multiset(first)


def _bits(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_text_round_trips(spark, request, which):
    folder = request.getfixturevalue(which)
    assert _bits(q.prices_csv_roundtrip(spark, folder)) == _bits(read_prices(spark, folder))
    back = q.stock_data_roundtrip(spark, folder)
    assert _bits(back) == _bits(_stock(spark, folder))
    listings = read_listings(spark, folder)
    norm = listings.select(
        "ticker", "exchange", "name",
        *[F.when(F.col(c).rlike(r"^\s*([nN]/[aA])?\s*$"), None).otherwise(F.col(c)).alias(c)
          for c in ("sector", "industry")],
    )
    assert _bits(q.listings_csv_roundtrip(spark, folder)) == _bits(norm)


def test_written_fields_are_quoted_where_needed(spark, tmp_path):
    rows = [("A", " lead", 1.5), ("B", "trail ", None), ("C", 'say "x", y', 2.0), ("D", "", 1e10), (None, "plain", 0.1)]
    df = spark.createDataFrame(rows, "ticker string, name string, close double").coalesce(1)
    sinks.write_delimited(df, str(tmp_path / "out"), sep=",")
    lines = [r.value for r in spark.read.text(str(tmp_path / "out")).collect()]
    assert lines == [
        "ticker,name,close", 'A," lead",1.5', 'B,"trail ",', 'C,"say ""x"", y",2.0', 'D,"",1.0E10', ",plain,0.1",
    ]


def test_report_lines_layout(spark, sf001):
    lines = [r.line for r in q.trend_report_lines(spark, sf001).collect()]
    assert reports.TREND_HEADER in lines
    data = [x for x in lines if x != reports.TREND_HEADER]
    assert data and all(x.startswith("['") and x.count("[") == 3 for x in data)
    assert not any("-0.0," in x or "-0.0]" in x for x in data)
    yl = [r.line for r in q.yearly_report_lines(spark, sf001).collect()]
    assert yl.count(reports.YEARLY_HEADER) == 1
    assert all(len(x.split("\t")) == 7 for x in yl)
    il = [r.line for r in q.industry_report_lines(spark, sf001).collect()]
    assert all(x.split("\t")[3].endswith("%") and x.split("\t")[4].endswith(")%") for x in il)


def test_plain_double_text(spark):
    from stockpile.functions.formatting import plain_double

    vals = [31.0, 12.159999847412109, 1e7, 1.5e-4, 0.0, -0.0, 123456789.125, 2.5e-7]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(plain_double("x")).collect()]
    assert got == ["31.0", "12.15999984741211", "10000000.0", "0.00015", "0.0", "0.0", "123456789.125",
                   "0.00000025"]
    assert all(float(g) == v for g, v in zip(got, vals))


def test_single_report_file(spark, sf001, tmp_path):
    from stockpile.sources.sinks import write_report

    out = str(tmp_path / f"r-{uuid.uuid4().hex}")
    write_report(reports.industry_report_lines(q.industry_report(spark, sf001)), out)
    files = [p for p in (tmp_path / out.split("/")[-1]).iterdir() if p.name.startswith("part-")]
    assert len(files) == 1
    rows = [x.split("\t") for x in files[0].read_text().splitlines()]
    keys = [(r[0], -float(r[3][:-1]) if r[3] != "%" else float("inf"), r[1], int(r[2])) for r in rows]
    assert keys == sorted(keys)


def test_sizes_in_turn_share_the_weighted_rows(spark, monkeypatch):
    df = spark.range(500).select((F.col("id") % 200).alias("id"))
    alone = [_multiset(sampling.resize_dataset(df, factor, seed=3)) for factor in (0.5, 1.5, 2.0)]
    written, weights = [], sampling._written_weights
    monkeypatch.setattr(sampling, "_written_weights", lambda *given: written.append(given) or weights(*given))
    assert [_multiset(rows) for rows in sampling.resized(df, [0.5, 1.5, 2.0], seed=3)] == alone
    assert len(written) == 1
