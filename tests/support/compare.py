"""Helpers for comparing results regardless of row order, with a tolerance for floating-point values."""

import math
from datetime import UTC, datetime
from functools import cache

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from seriescast.sources.schemas import SCHEMAS


@cache
def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_rows(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def index_by_key(result, *key_cols):
    """Index rows by their key columns, asserting that the key is unique."""
    rows = collect_rows(result)
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def _is_inexact(value):
    return isinstance(value, float) or (
        isinstance(value, list) and bool(value) and _is_inexact(value[0])
    )


def _sort_key(value):
    if isinstance(value, list):
        return f"{len(value)} {_sort_key(value[0]) if value else ''}"
    return repr(value.astimezone(UTC) if isinstance(value, datetime) else value)


def _values_match(actual, expected, rel, slack):
    if actual is None or expected is None or not _is_inexact(expected):
        return actual == expected
    if isinstance(expected, list):
        actual = np.array(actual)
        expected = np.array(expected)
        return actual.shape == expected.shape and np.allclose(
            actual, expected, rel, slack, equal_nan=True
        )
    return math.isclose(actual, expected, rel_tol=rel, abs_tol=slack) or (
        math.isnan(actual) and math.isnan(expected)
    )


def assert_same_rows(actual, expected, rel=1e-9, slack=1e-11, ignoring=()):
    actual, expected = (
        [
            {name: value for name, value in row.items() if name not in ignoring}
            for row in collect_rows(rows)
        ]
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    assert list(actual[0]) == list(
        expected[0]
    ), f"columns {list(actual[0])} instead of {list(expected[0])}"
    sort_cols = sorted(
        expected[0], key=lambda name: any(_is_inexact(row[name]) for row in expected)
    )

    def row_sort_key(row):
        return [_sort_key(row[name]) for name in sort_cols]

    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        for name in expected_row:
            assert _values_match(
                actual_row[name], expected_row[name], rel, slack
            ), f"{name} differs:\n{actual_row}\n{expected_row}"[:2000]
