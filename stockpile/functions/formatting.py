"""Text forms of numbers and report lines, built from Spark string functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockpile.functions.expressions import no_negative_zero


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed(x: Column | str, digits: int) -> Column:
    """Exactly ``digits`` decimals, rounded half away from zero; never '-0.00'.
    NULL stays NULL (Java's formatter would print a cut-off 'null')."""
    r = no_negative_zero(F.round(_col(x), digits))
    return F.when(r.isNotNull(), F.format_string(f"%.{digits}f", r))


def plain_double(x: Column | str) -> Column:
    """Shortest decimal text that reads back as the same double, without an
    exponent and with at least one digit after the point (31.0, 0.0001)."""
    x = no_negative_zero(_col(x))
    s = x.cast("string")
    sci = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, sci, 1)
    digits = F.concat(F.regexp_extract(s, sci, 2), F.regexp_extract(s, sci, 3))
    exp = F.regexp_extract(s, sci, 4).cast("int")
    big = F.when(
        F.length(digits) > exp + 1,
        F.concat(F.substring(digits, 1, exp + 1), F.lit("."), F.substring(digits, exp + 2, 400)),
    ).otherwise(F.concat(F.rpad(digits, exp + 1, "0"), F.lit(".0")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    expanded = F.concat(sign, F.when(exp >= 0, big).otherwise(small))
    trimmed = F.regexp_replace(expanded, r"(\.[0-9]*?[0-9])0+$", "$1")
    return F.when(s.contains("E"), trimmed).otherwise(s)


def empty_if_null(x: Column) -> Column:
    return F.coalesce(x, F.lit(""))


def bracket_list(items: Column, quote: bool = False) -> Column:
    """'[a, b, c]' from an array of strings; ``quote`` wraps each item in '."""
    if quote:
        items = F.transform(items, lambda v: F.concat(F.lit("'"), v, F.lit("'")))
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))
