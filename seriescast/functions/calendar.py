"""Date arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriescast.functions.numbers import cast_if_matches

MAX_PERIOD = "max"

# Maximum number of calendar days in each period unit.
DAYS_PER_UNIT = {"d": 1, "mo": 31, "y": 366}

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def _parse_period(period: str) -> tuple[int, str]:
    match = re.fullmatch("([1-9][0-9]{0,2})(d|mo|y)", period)
    if not match:
        raise ValueError(
            f"A period is written like '5d', '6mo', '20y' or '{MAX_PERIOD}', not {period!r}."
        )
    return int(match[1]), match[2]


def is_in_period(date_col: str, end_date_col: str, period: str) -> Column:
    """Check whether ``date_col`` is strictly after ``end_date_col`` minus ``period``, using calendar arithmetic."""
    if period == MAX_PERIOD:
        return F.lit(True)
    count, unit = _parse_period(period)
    if unit == "d":
        return F.col(date_col) > F.date_sub(end_date_col, count)
    return F.col(date_col) > F.add_months(
        end_date_col, -count * (12 if unit == "y" else 1)
    )


def max_days_in_period(period: str) -> float:
    """Return an upper bound on the number of days in a period."""
    if period == MAX_PERIOD:
        return math.inf
    count, unit = _parse_period(period)
    return count * DAYS_PER_UNIT[unit]


def day_name(date_col: Column | str) -> Column:
    """Return the English weekday name. Avoids ``date_format``, which casts to a timestamp in the session time zone."""
    return F.lit(DAY_NAMES)[F.weekday(date_col)]


def format_date(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM-dd."""
    return F.to_date(date_col).cast("string")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3_600) * 3_600)


def from_epoch_millis(text: Column) -> Column:
    """Parse a string of up to 13 digits as a timestamp in epoch milliseconds, returning null for any other input."""
    return F.timestamp_millis(cast_if_matches(text, "[0-9]{1,13}", "bigint"))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time in fractional seconds, or null if the end is missing or precedes the start."""
    micros = F.unix_micros(end_col) - F.unix_micros(start_col)
    return F.when(micros >= 0, micros / 1e6)


def add_business_days(date_col: Column | str, n_days: Column) -> Column:
    """Add ``n_days`` business days (Monday to Friday) to a date. Holidays are not skipped."""
    weekday = F.weekday(date_col)
    days_since_monday = F.least(weekday, F.lit(4)) + n_days
    return F.date_add(
        date_col,
        (days_since_monday + F.floor(days_since_monday / 5) * 2 - weekday).cast("int"),
    )
