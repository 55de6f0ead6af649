"""Delimited text with line breaks in fields, read in one piece and in many."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stockpile import storage
from stockpile.operators.prepare import prepare_stock_data
from stockpile.plans import jobs
from stockpile.schemas import LISTINGS, PRICES
from stockpile.sources import sinks
from stockpile.sources.export import read_stock_data
from stockpile.sources.records import read_delimited_records, read_records

# Made-up names that strain the quoting.
NAMES = ["Two\nLines", "ends\r", "\r\nCo", 'say "hi";', "", " edge ", "a,b", '"', "\n", "plain", "N/A"]


@pytest.fixture
def small_blocks(spark):
    before = {key: spark.conf.get(key) for key in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}

    def use(size: int) -> None:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
        spark.conf.set("spark.sql.files.openCostInBytes", "1")

    yield use
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("size", [50, 201, 10_000_000])
def test_records_survive_any_split(spark, small_blocks, size):
    rng = random.Random(7)
    marks = ["a", "é", '"', "\n", "\r", "\r\n", ",", " ", ""]
    text = lambda: "".join(rng.choices(marks, k=rng.randint(0, 9)))
    rows = [(f"T{i}", text(), text(), None if i % 5 else "", "x" * (i % 40)) for i in range(150)]
    path = storage.fresh_dir(spark, "test-records")
    sinks.write_delimited(spark.createDataFrame(rows, LISTINGS).coalesce(2), path, sep=",")
    small_blocks(size)
    found = read_delimited_records(spark, path, LISTINGS).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(rows, key=str)
    assert all(r["malformed_line"] is None for r in found)


def test_line_numbers_and_open_quotes(spark):
    path = storage.fresh_dir(spark, "test-open-quotes")
    spark.createDataFrame([('h\n"a\nb"\nc\nd"e\nf',)], "value string").coalesce(1).write.text(path)
    found = [(r["line_no"], r["line"]) for r in read_records(spark, path).orderBy("line_no").collect()]
    assert found == [(1, "h"), (2, '"a\nb"'), (4, "c"), (5, 'd"e\nf')]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_preparation_keeps_every_name(spark, fmt):
    day = dt.date(2010, 1, 4)
    prices = spark.createDataFrame([(f"T{i}", 1.5, None, 2.0, 1.0, 1e22, 7, day) for i in range(len(NAMES))], PRICES)
    listings = spark.createDataFrame([(f"T{i}", "NYSE", name, "S", "N/A") for i, name in enumerate(NAMES)], LISTINGS)
    raw, out = storage.fresh_dir(spark, "test-names"), storage.fresh_dir(spark, "test-names-out")
    for name, table in (("prices", prices), ("listings", listings)):
        sinks.write_delimited(table, f"{raw}/{name}", sep=",") if fmt == "csv" else table.write.parquet(f"{raw}/{name}")
    expected = sorted(map(tuple, prepare_stock_data(prices, listings).collect()))
    assert [row[8] for row in expected] == [NAMES[int(row[0][1:])] for row in expected]
    assert sorted(map(tuple, jobs.prepare_stock_data_job(spark, f"{raw}/prices", f"{raw}/listings", out, fmt).collect())) == expected
    assert sorted(map(tuple, read_stock_data(spark, f"{out}/stock_data/text").collect())) == expected


def test_malformed_records_are_quarantined_whole(spark):
    path, out = storage.fresh_dir(spark, "test-malformed"), storage.fresh_dir(spark, "test-malformed-out")
    good, bad = 'A;1;2;1;2;5;2010-01-04;NYSE;"Two\nLines";;', 'B;x;2;1;2;5;2010-01-04;NYSE;"Three\n\nLines";;'
    spark.createDataFrame([(f"{good}\n{bad}",)], "value string").coalesce(1).write.text(path)
    assert [r["name"] for r in jobs.load_export_records_job(spark, path, out).collect()] == ["Two\nLines"]
    [row] = spark.read.parquet(f"{out}/parsed").where("status = 'malformed'").collect()
    assert (row["line"], row["line_no"], row["reason"]) == (bad, 3, "bad_number")


def test_empty_tables_have_a_header(spark):
    path = storage.fresh_dir(spark, "test-header")
    sinks.write_delimited(spark.createDataFrame([], LISTINGS), path)
    assert [r[0] for r in spark.read.text(path).collect()] == [";".join(LISTINGS.names)]
    assert read_delimited_records(spark, path, LISTINGS, ";").where(F.lit(True)).count() == 0
