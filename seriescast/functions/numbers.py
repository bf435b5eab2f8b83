"""Strict numeric parsing and guards against NaN and infinity."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. NaN gives false because Spark orders it above infinity; null gives null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), F.col(value) if isinstance(value, str) else value)


def all_not_null(col_names: Iterable[str]) -> Column:
    """Check whether all the given columns are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in col_names))


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast a string to ``data_type`` if it fully matches the pattern, otherwise return null.

    A cast alone is too lenient for validation: it trims whitespace and accepts signs, suffixes and partial dates.
    """
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_integer(text: Column) -> Column:
    """Parse a logged parameter as an integer, ignoring surrounding spaces. Decimals such as '32.0' give null."""
    return cast_if_matches(F.trim(text), "-?[0-9]{1,9}", "int")


def parse_float(text: Column) -> Column:
    """Parse a logged parameter as a finite double, ignoring surrounding spaces."""
    return finite_or_null(cast_if_matches(F.trim(text), DECIMAL_PATTERN, "double"))


def span(min_col: str, max_col: str) -> Column:
    """Return the min-max scaling denominator. It is 1 for a constant column, which therefore scales to 0."""
    return F.expr(f"if({max_col} = {min_col}, 1, {max_col} - {min_col})")


def format_dollars(price: Column | str) -> Column:
    """Format a price as a string such as '$1234.50'."""
    return F.format_string("$%.2f", price)
