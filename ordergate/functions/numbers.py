"""Numeric validation and parsing for CSV cells and JSON strings."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an ASCII decimal or infinity. A plain cast would also accept `7d`, `0x1p3` and `NaN`.
NUMBER_PATTERN = (
    r"[ \t]*+[+-]?+"
    r"(?:(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|(?i:inf(?:inity)?+))"
    r"[ \t]*+"
)
INTEGER_PATTERN = r"\A[ \t]*+[+-]?+[0-9]++[ \t]*+\z"

# At or above this magnitude, a double cannot distinguish consecutive integers.
EXACT_INTEGER_LIMIT = float(2**53)


def is_number(text: Column) -> Column:
    return text.rlike(rf"\A{NUMBER_PATTERN}\z")


def number(text: Column, known: Column | None = None) -> Column:
    """Parse text as a double, or null if non-numeric. Validation is skipped where `known` is true."""
    is_numeric = is_number(text) if known is None else known | is_number(text)
    return F.when(is_numeric, text.try_cast("double"))


def cut(value: Column) -> Column:
    """Truncate a double to a bigint, or return null if it is outside the exact integer range."""
    return F.when(F.abs(value) < EXACT_INTEGER_LIMIT, value.try_cast("bigint"))


def is_whole(value: Column) -> Column:
    return (F.abs(value) < EXACT_INTEGER_LIMIT) & (value == F.rint(value))


@cache
def without_nan(col_name: str) -> Column:
    """Replace NaN with null, preserving the type. Typed tables may use NaN for missing values."""
    value = F.col(col_name)
    return F.when(~F.isnan(value.try_cast("double")), value)


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Integer-divide a non-negative bigint without losing precision at any magnitude."""
    return F.call_function("div", dividend, F.lit(divisor))
