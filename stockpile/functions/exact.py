"""Exact sums of doubles of any size, the same for every order and partitioning.

A price counts as the decimal number that it is written as. No single decimal
type holds both 1e21 and 1e-19, so values are summed by bands of magnitude, each
twelve powers of ten wide. Prices of usual size all lie in band 0. To use this,
group by the :func:`band` of each summed column beside the other keys, sum
:func:`in_band` there, collect the few partial sums of each group, and add them up
with :func:`combined`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Powers of ten in a band; band 0 reaches from 0.001 to below 1e9.
WIDTH = 12
#: Holds every value of a band: 17 digits, the last of them at the nineteenth decimal at most.
VALUE = "decimal(28,19)"
TOTAL = "decimal(37,19)"


_USUAL = "({x} = 0 OR (abs({x}) >= 0.001D AND abs({x}) < 1e9D))"
_FINITE = "abs({x}) < double('inf')"
# The power of ten in the written form of a value outside band 0, such as 21 in 1.0E21.
_EXPONENT = "int(substring_index(string({x}), 'E', -1))"


def band(x: str) -> Column:
    """Band of magnitude of a column; 0 for NULL and for values that aren't finite."""
    return F.expr(
        f"CASE WHEN {_USUAL} OR {{x}} IS NULL OR NOT {_FINITE} THEN 0"
        f" ELSE int(floor(({_EXPONENT} + 3) / {WIDTH})) END".format(x=x)
    )


def in_band(x: str) -> Column:
    """A column's values as decimals, divided by their band's power of ten; NULL if not finite."""
    moved = f"concat(substring_index(string({{x}}), 'E', 1), 'E', pmod({_EXPONENT} + 3, {WIDTH}) - 3)"
    return F.expr(
        f"CASE WHEN {_USUAL} THEN CAST({{x}} AS {VALUE}) WHEN {_FINITE} THEN CAST({moved} AS {VALUE}) END".format(x=x)
    )


def combined(parts: str, *sums: tuple[str, str, int]) -> Column:
    """The total of a group's partial sums as one double, or the difference between two totals.

    ``parts`` is an array column with a struct for each combination of bands
    in the group. Each of ``sums`` names the fields that hold a column's band
    and sum there, and whether to add (1) or to subtract (-1) it. NULL if there
    is nothing to sum.
    """
    entries = ", ".join(
        f"transform({parts}, p -> struct(p.{at} AS band, CAST({sign} * CAST(p.{total} AS {TOTAL}) AS {TOTAL}) AS total))"
        for at, total, sign in sums
    )
    entries = f"filter(concat({entries}), e -> e.total IS NOT NULL)"
    zero = f"CAST(0 AS {TOTAL})"
    in_one = f"aggregate(filter({entries}, e -> e.band = b), {zero}, (t, e) -> CAST(t + e.total AS {TOTAL}))"
    # In two steps, as the whole power of ten may lie beyond a double's range where the total doesn't.
    half = f"pow(10D, b * {WIDTH // 2})"
    bands = f"array_sort(array_distinct(transform({entries}, e -> e.band)))"
    return F.expr(
        f"CASE WHEN size({entries}) > 0 THEN aggregate({bands}, 0D, (s, b) -> s + double({in_one}) * {half} * {half}) END"
    )
