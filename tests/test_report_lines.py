"""Report lines against a plain-Python formatting of DuckDB's results."""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from stockpile.operators import industry, reports, trends, yearly
from stockpile.plans import folder as q
from tests.compare import assert_same


def _fixed(x, digits):
    if x is None:
        return ""
    v = Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)
    s = f"{v:.{digits}f}"
    return s[1:] if s.startswith("-") and float(v) == 0 else s


def _plain(x):
    return "" if x is None else np.format_float_positional(x + 0.0, unique=True, trim="0")


def _s(x):
    return "" if x is None else str(x)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_yearly_lines(spark, request, which):
    folder = request.getfixturevalue(which)
    con = request.getfixturevalue("con001" if which == "sf001" else "con_odd")
    want = {reports.YEARLY_HEADER}
    for t, n, y, pc, lo, hi, av in con.execute(yearly.YEARLY_STATS_SQL).fetchall():
        want.add("\t".join([t, n, str(y), _fixed(pc, 2), _plain(lo), _plain(hi), _fixed(av, 2)]))
    got = [r.line for r in q.yearly_report_lines(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_industry_lines(spark, request, which):
    folder = request.getfixturevalue(which)
    con = request.getfixturevalue("con001" if which == "sf001" else "con_odd")
    want = set()
    for s, i, y, ch, gt, _gn, gc, vt, _vn, vol in con.execute(industry.INDUSTRY_REPORT_SQL).fetchall():
        want.add("\t".join([s, i, str(y), _fixed(ch, 2) + "%", f"({_s(gt)},{_fixed(gc, 2)})%", f"({_s(vt)},{_s(vol)})"]))
    got = [r.line for r in q.industry_report_lines(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_trend_lines(spark, request, which):
    folder = request.getfixturevalue(which)
    con = request.getfixturevalue("con001" if which == "sf001" else "con_odd")
    want = {reports.TREND_HEADER}
    for members, changes, years in con.execute(trends.SHARED_TRENDS_SQL).fetchall():
        m = "[" + ", ".join(f"'{x}'" for x in members) + "]"
        c = "[" + ", ".join(_fixed(x, 1) for x in changes) + "]"
        y = "[" + ", ".join(str(x) for x in years) + "]"
        want.add(f"{m} {c} {y}")
    got = [r.line for r in q.trend_report_lines(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("name", ["preview_yearly_stats", "preview_industry_report", "preview_shared_trends"])
def test_previews(spark, sf001, con001, name):
    assert_same(getattr(q, name)(spark, sf001), con001, getattr(reports, name.upper() + "_SQL"))
