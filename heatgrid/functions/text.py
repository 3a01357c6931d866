"""Text helpers: lines, digit-only tokens, delimited fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = "\\A[0-9]+\\z"


def lines(text: Column, breaks: str = "[\\r\\n]") -> Column:
    """Array of the lines of a text, split at any of the given break characters."""
    return F.split(text, breaks, -1)


def is_digits(x: Column) -> Column:
    """True for non-empty ASCII digit strings (no sign, no point)."""
    return x.rlike(DIGITS)


def digit_values(tokens: Column) -> Column:
    """Keep the digit-only tokens of an array and cast them to exact decimals."""
    return F.transform(F.filter(tokens, is_digits), lambda t: t.try_cast("decimal(38,0)"))


def strip_ws(x: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(x, "^\\s+|\\s+$", "")


def without_spaces(x: Column) -> Column:
    return F.replace(x, F.lit(" "), F.lit(""))


def fields(line: Column, sep: str = "\\|") -> Column:
    """Split a delimited line keeping trailing empty fields."""
    return F.split(line, sep, -1)


def mean_half_even(values: Column) -> Column:
    """Mean of a numeric array rounded half to even, NULL for an empty array."""
    total = F.aggregate(values, F.lit(0).cast("decimal(38,0)"), lambda acc, v: acc + v)
    return F.when(F.size(values) > 0, F.bround(total / F.size(values), 0))
