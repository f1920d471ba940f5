"""Exact integer arithmetic and strict numeric parsing for the CSV export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Eighteen digits always fit in a bigint. Unlike $, \z does not allow a trailing newline.
_WHOLE_NUMBER = r"\A[0-9]{1,18}\z"
_PLAIN_DECIMAL = r"\A[0-9]++(\.[0-9]++)?\z"


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, without casting to floating point."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def parse_whole_number(text: Column) -> Column:
    """Parse 1 to 18 digits as a bigint; return null for anything else, such as '12.0' or ' 12'."""
    return F.when(text.rlike(_WHOLE_NUMBER), text.try_cast("bigint"))


def parse_float(text: Column) -> Column:
    """Parse digits with an optional fraction as the nearest 32-bit float; otherwise return null."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("float"))
