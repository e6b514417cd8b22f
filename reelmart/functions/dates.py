"""Date expressions. Days begin at midnight UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# The date dimension stores English names, padded with spaces to the length of the longest.
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]
WEEKDAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
NAME_WIDTH = 9

_PERIOD = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}(-[0-9]{1,2})?\z"


def epoch_to_timestamp(seconds: Column | str) -> Column:
    return F.timestamp_seconds(seconds)


def utc_day_number(timestamp: Column | str) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(utc_day_number(timestamp))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return month_floor(utc_date(timestamp))


def utc_year(timestamp: Column | str) -> Column:
    return F.year(utc_date(timestamp))


def month_floor(day: Column | str) -> Column:
    return F.trunc(day, "month")


def month_add(day: Column | str, months: int) -> Column:
    """Add calendar months, clamping to the last day of the target month."""
    return F.add_months(day, months)


def month_number(day: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def month_from_number(number: Column) -> Column:
    """Convert a ``month_number`` to the first day of that month."""
    return F.make_date(
        F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1)
    )


def day_label(day: Column | str) -> Column:
    """Format the date as ``yyyy-MM-dd``."""
    return F.to_date(day).cast("string")


def month_label(day: Column | str) -> Column:
    """Format the date as ``yyyy-MM``."""
    return F.substring(day_label(day), 1, 7)


def quarter_label(day: Column | str) -> Column:
    """Format the date's quarter as ``Q1`` to ``Q4``."""
    return F.concat(F.lit("Q"), F.quarter(day).cast("string"))


def date_key(day: Column | str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def month_name(day: Column | str) -> Column:
    return _padded_name(MONTH_NAMES, F.month(day))


def weekday_number(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def weekday_name(day: Column | str) -> Column:
    return _padded_name(WEEKDAY_NAMES, weekday_number(day))


def is_weekend(day: Column | str) -> Column:
    return weekday_number(day) >= 6


def parse_date(text: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))


def parse_period(text: Column) -> Column:
    """Parse ``yyyy-M-d`` as a date, or ``yyyy-M`` as the first day of the month.

    Any other input, including values with surrounding whitespace, returns null.
    """
    return F.when(text.rlike(_PERIOD), text.try_cast("date"))


def _padded_name(names: list[str], position: Column) -> Column:
    return F.rpad(F.element_at(F.lit(names), position), NAME_WIDTH, " ")
