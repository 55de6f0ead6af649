"""Column expressions shared by the operators."""

from stockpile.functions.expressions import (
    missing_word_to_null,
    no_negative_zero,
    pct_change,
    rounded,
    within_years,
    year_of,
)

__all__ = ["missing_word_to_null", "no_negative_zero", "pct_change", "rounded", "within_years", "year_of"]
