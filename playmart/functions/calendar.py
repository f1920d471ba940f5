"""Extract UTC date parts from epoch milliseconds.

Values are derived with integer arithmetic and never cast to a timestamp, so they are independent
of the session time zone.
"""

from __future__ import annotations

from datetime import date
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.numbers import floor_div

MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 24 * MILLIS_PER_HOUR

FirstWeekday = Literal["monday", "sunday"]


def start_of_day(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * MILLIS_PER_DAY


def epoch_day(millis: Column) -> Column:
    return floor_div(millis, MILLIS_PER_DAY)


def utc_date(millis: Column) -> Column:
    """Return the UTC date, or null if the value is out of range for a date."""
    return F.date_from_unix_date(epoch_day(millis).try_cast("int"))


def utc_hour(millis: Column) -> Column:
    return F.pmod(floor_div(millis, MILLIS_PER_HOUR), 24).cast("int")


def hour_start(millis: Column) -> Column:
    """Truncate epoch milliseconds to the start of the hour."""
    return millis - F.pmod(millis, MILLIS_PER_HOUR)


def week_start(millis: Column) -> Column:
    """Return the Monday of the UTC week."""
    return F.trunc(utc_date(millis), "week")


def calendar_parts(millis: Column, first_weekday: FirstWeekday) -> list[Column]:
    """Return hour, day, ISO week, month, calendar year, and weekday with ``first_weekday`` as 0.

    The ISO week is intentionally paired with the calendar year: 2024-12-31 is week 1 of year 2024.
    """
    day = utc_date(millis)
    weekday = {"monday": F.weekday(day), "sunday": F.dayofweek(day) - 1}[first_weekday]
    return [
        utc_hour(millis).alias("hour"),
        F.dayofmonth(day).alias("day"),
        F.weekofyear(day).alias("week"),
        F.month(day).alias("month"),
        F.year(day).alias("year"),
        weekday.alias("weekday"),
    ]
