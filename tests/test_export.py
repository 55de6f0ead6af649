"""The export parser against a plain-Python reading of the same rules."""

import re

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from stockpile.schemas import STOCK_LINES
from stockpile.sources.export import load_stock_lines, parse_export, stock_lines_quarantine
from tests.export_oracle import parse


def _expected(rows):
    valid, bad = [], []
    for r in rows:
        status, out = parse(r.line)
        if status == "valid":
            valid.append((r.source_file, r.line_no, *out))
        elif status == "malformed":
            bad.append((r.source_file, r.line_no, r.line, out))
    return sorted(valid, key=repr), sorted(bad, key=repr)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_export_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{folder}/stock_lines.parquet")
    want_valid, want_bad = _expected(lines.collect())
    got_valid = sorted((tuple(r) for r in load_stock_lines(lines).collect()), key=repr)
    got_bad = sorted((tuple(r) for r in stock_lines_quarantine(lines).collect()), key=repr)
    assert got_valid == want_valid
    assert got_bad == want_bad


# Made-up lines for the test, covering each rule once.
CASES = [
    ("ticker;open;close;low;high;volume;date;exchange;name;sector;industry", "header", None),
    ("TICKER;OPEN;close;low;high;volume;date;exchange;name;sector;industry", "header", None),
    ("   \r", "malformed", "empty"),
    ("A;1;2;0.5;3;100;2010-01-04;NYSE;Acme;Tech", "malformed", "field_count"),
    ("A;1;2;0.5;3;100;2010-01-04;NYSE;Acme;Tech;Chips;x", "malformed", "field_count"),
    (";1;2;0.5;3;100;2010-01-04;NYSE;Acme;Tech;Chips", "malformed", "no_ticker"),
    ("A;1;2;0.5;3;100;2001-13-01;NYSE;Acme;Tech;Chips", "malformed", "bad_date"),
    ("A;1;2;0.5;3;100;2003-02-30;NYSE;Acme;Tech;Chips", "malformed", "bad_date"),
    ("A;1;2;0.5;3;100;03/14/2005;NYSE;Acme;Tech;Chips", "malformed", "bad_date"),
    ("A;1;2;0.5;3;100;;NYSE;Acme;Tech;Chips", "malformed", "bad_date"),
    ("A;1;abc;0.5;3;100;2010-01-04;NYSE;Acme;Tech;Chips", "malformed", "bad_number"),
    ("A;1;1.2.3;0.5;3;100;2010-01-04;NYSE;Acme;Tech;Chips", "malformed", "bad_number"),
    ("A;1;-;0.5;3;100;2010-01-04;NYSE;Acme;Tech;Chips", "malformed", "bad_number"),
    ("A;1;2;0.5;3;41523.5;2010-01-04;NYSE;Acme;Tech;Chips", "malformed", "bad_number"),
    ("A;1;;0.5;3;;2010-01-04;NYSE;Acme;N/A;n/a", "valid", ("A", 1.0, None, 0.5, 3.0, None)),
    ('A;1e2;2;0.5;3;7;2010-01-04;NYSE;"Acme; ""The"" Co";;', "valid", ("A", 100.0, 2.0, 0.5, 3.0, 7)),
    ("A;1;2;0.5;3;7;2010-01-04;NYSE;Acme;Tech;Chips  \r", "valid", ("A", 1.0, 2.0, 0.5, 3.0, 7)),
]


def test_rules_one_by_one(spark):
    rows = [Row(source_file="f", line_no=i + 1, line=c[0]) for i, c in enumerate(CASES)]
    got = {r.line_no: r for r in parse_export(spark.createDataFrame(rows, STOCK_LINES)).collect()}
    for i, (line, status, detail) in enumerate(CASES):
        r = got[i + 1]
        assert r.status == status, line
        if status == "malformed":
            assert r.reason == detail, line
        if status == "valid":
            assert (r.ticker, r.open, r.close, r.low, r.high, r.volume) == detail
    quoted = got[16]
    assert quoted.name == 'Acme; "The" Co' and quoted.sector is None and quoted.industry is None
    assert got[15].sector is None and got[15].industry is None
    assert got[17].industry == "Chips"


def test_prepare_job_text_reads_back(spark, odd):
    from stockpile import storage
    from stockpile.operators.prepare import prepare_stock_data
    from stockpile.plans.jobs import prepare_stock_data_job
    from stockpile.sources import read_listings, read_prices
    from stockpile.sources.tables import table_path

    out = storage.fresh_dir(spark, "test-prepare-job")
    back = prepare_stock_data_job(spark, table_path(odd, "daily_prices"), table_path(odd, "listings"), out)
    want = prepare_stock_data(read_prices(spark, odd), read_listings(spark, odd))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    held = spark.read.parquet(f"{out}/held_out_listings")
    assert held.count() > 0 and set(held.columns) >= {"ticker", "listings"}
    text = spark.read.text(f"{out}/stock_data/text")
    assert text.where(text.value.startswith("ticker;open;close")).count() >= 1


def test_very_long_quoted_fields(spark):
    from stockpile.sources.export import parse_export

    # Made-up lines: a long name that is closed, one of doubled quotes, and one that is never closed.
    names = ['"' + "x" * 200_000 + '"', '"' + '""' * 20_000 + '"', '"' + "x" * 200_000]
    lines = [("f", i, f"T{i};1;1;1;1;5;2001-01-02;NYSE;{name};S;I") for i, name in enumerate(names)]
    found = parse_export(spark.createDataFrame(lines, "source_file string, line_no bigint, line string")).collect()
    assert [len(r["name"]) for r in sorted(found, key=lambda r: r["line_no"])] == [200_000, 20_000, 200_001]


@pytest.mark.parametrize("missing_text", [False, True])
def test_parser_is_short_enough_to_be_compiled(spark, capsys, missing_text):
    lines = spark.range(1).select(F.lit("f").alias("source_file"), F.col("id").alias("line_no"), F.lit(";").alias("line"))
    parse_export(lines, missing_text).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The virtual machine only interprets longer methods.
    assert sizes and max(sizes) < 8000
