"""Scalar column expressions: percentage change, rounding and text cleaning.

Every function returns a Column built from Spark's own expressions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sector or industry text that means "not classified": empty or N/A, any case,
# once surrounding white space is removed.
MISSING_CLASSIFICATION = r"^\s*([nN]/[aA])?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_change(start: Column | str, end: Column | str, on_zero: float | None = None) -> Column:
    """``(end - start) / start * 100`` in that order; NULL when start is NULL,
    and NULL (or ``on_zero``) when start is 0."""
    start, end = _col(start), _col(end)
    change = F.try_divide(end - start, start) * F.lit(100.0)
    if on_zero is None:
        return change
    return F.when(start == 0, F.lit(float(on_zero))).otherwise(change)


def no_negative_zero(x: Column | str) -> Column:
    """Replace -0.0 by 0.0 and keep every other value, NULL included."""
    x = _col(x)
    return F.when(x == 0, F.lit(0.0)).otherwise(x)


def rounded(x: Column | str, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals, never giving -0.0."""
    return no_negative_zero(F.round(_col(x), digits))


def missing_word_to_null(x: Column | str) -> Column:
    """NULL for empty or 'N/A' classification text; other text kept as written."""
    x = _col(x)
    return F.when(x.rlike(MISSING_CLASSIFICATION), F.lit(None).cast("string")).otherwise(x)


def year_of(date: Column | str) -> Column:
    """Calendar year of a date as an integer."""
    return F.year(_col(date)).cast("int")


def within_years(date: Column | str, years: list[int]) -> Column:
    """True when the date falls in one of the calendar ``years``, written as
    date ranges so that Parquet scans can skip row groups outside them."""
    d = _col(date)
    cond = F.lit(False)
    for y in sorted(set(years)):
        start, end = F.lit(f"{y:04d}-01-01").cast("date"), F.lit(f"{y + 1:04d}-01-01").cast("date")
        cond = cond | ((d >= start) & (d < end))
    return cond
