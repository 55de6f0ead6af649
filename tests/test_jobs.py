"""End-to-end jobs from the raw export, against plain-Python computations."""

import math
from decimal import ROUND_HALF_UP, Decimal

import pytest

from stockpile import storage
from stockpile.plans import jobs
from tests.export_oracle import parse


def _valid_rows(lines):
    out = []
    for r in lines.collect():
        status, row = parse(r.line)
        if status == "valid":
            out.append(row)
    return out


def _round(x, digits):
    if x is None:
        return None
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)) + 0.0


def _first_last(rows):
    """First and last close of one ticker-year, lowest and highest on ties."""
    closes = [(d, c) for d, c in rows if c is not None]
    if not closes:
        return None, None
    lo_day, hi_day = min(d for d, _ in closes), max(d for d, _ in closes)
    return min(c for d, c in closes if d == lo_day), max(c for d, c in closes if d == hi_day)


def _yearly_stats(rows):
    groups = {}
    for ticker, _open, close, low, high, volume, day, _ex, name, _sec, _ind in rows:
        groups.setdefault((ticker, day.year), []).append((day, close, low, high, volume, name))
    out = []
    for (ticker, year), g in groups.items():
        first, last = _first_last([(d, c) for d, c, *_ in g])
        pct = None if first in (None, 0) else _round((last - first) / first * 100, 2)
        lows = [r[2] for r in g if r[2] is not None]
        highs = [r[3] for r in g if r[3] is not None]
        vols = [r[4] for r in g if r[4] is not None]
        names = [r[5] for r in g if r[5] is not None]
        out.append((
            ticker,
            min(names) if names else None,
            year,
            pct,
            min(lows) if lows else None,
            max(highs) if highs else None,
            sum(vols) / len(vols) if vols else None,
        ))
    return sorted(out, key=repr)


def _close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_yearly_stats_job_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    lines_path = f"{folder}/stock_lines.parquet"
    want = _yearly_stats(_valid_rows(spark.read.parquet(lines_path)))
    out = storage.fresh_dir(spark, "test-yearly-job")
    got = sorted((tuple(r) for r in jobs.yearly_stats_job(spark, lines_path, out).collect()), key=repr)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4]
        assert all(_close(a, b) for a, b in zip(g[4:], w[4:])), (g, w)
    report = spark.read.text(f"{out}/report").collect()
    assert len(report) == len(want) + 1


def _shared_trends(rows, start=2000, length=3):
    groups = {}
    for ticker, _open, close, _low, _high, _vol, day, *_ in rows:
        if day.year >= start:
            groups.setdefault((ticker, day.year), []).append((day, close))
    changes = {}
    for (ticker, year), g in groups.items():
        first, last = _first_last(g)
        if sum(c is not None for _, c in g) >= 3 and first not in (None, 0):
            changes.setdefault(ticker, {})[year] = _round((last - first) / first * 100, 1)
    patterns = {}
    for ticker, by_year in changes.items():
        for y in by_year:
            years = tuple(range(y, y + length))
            if all(k in by_year for k in years):
                patterns.setdefault((years, tuple(by_year[k] for k in years)), []).append(ticker)
    return sorted(
        (tuple(sorted(members)), changes_, years)
        for (years, changes_), members in patterns.items()
        if len(members) >= 2
    )


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shared_trends_job_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    lines_path = f"{folder}/stock_lines.parquet"
    want = _shared_trends(_valid_rows(spark.read.parquet(lines_path)))
    out = storage.fresh_dir(spark, "test-trends-job")
    got = sorted(
        (tuple(r.members), tuple(r.changes), tuple(r.years))
        for r in jobs.shared_trends_job(spark, lines_path, out).collect()
    )
    assert got == want
    assert len(spark.read.text(f"{out}/report").collect()) >= len(want)


def _profile(rows, names, text_columns):
    out = []
    for i, name in enumerate(names):
        values = [r[i] for r in rows]
        present = [v for v in values if v is not None]
        lengths = [len(v) for v in present] if name in text_columns else []
        out.append((
            name,
            len(values),
            len(values) - len(present),
            len(set(present)),
            min(lengths) if lengths else None,
            sum(lengths) / len(lengths) if lengths else None,
            max(lengths) if lengths else None,
        ))
    return sorted(out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_export_profile_matches_plain_python(spark, request, which):
    from stockpile.plans import folder as q
    from tests.export_oracle import HEADER

    folder = request.getfixturevalue(which)
    names = HEADER.split(";")
    text = {"ticker", "exchange", "name", "sector", "industry"}
    want = _profile(_valid_rows(spark.read.parquet(f"{folder}/stock_lines.parquet")), names, text)
    got = sorted(
        (r.column_name, r.rows, r.missing, r.distinct_values, r.min_length, r.mean_length, r.max_length)
        for r in q.profile_stock_data(spark, folder).collect()
    )
    assert [g[:5] + g[6:] for g in got] == [w[:5] + w[6:] for w in want]
    assert all(_close(g[5], w[5]) for g, w in zip(got, want))
