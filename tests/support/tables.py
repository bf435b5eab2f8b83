"""Helpers for writing small input tables and reading job output."""

import itertools
import json
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seriescast.sources.schemas import SCHEMAS
from seriescast.sources.tables import Table, Workspace

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}

LAST_DAY = date(2025, 6, 27)


def timestamp_at(seconds=0.0):
    """Return the UTC timestamp ``seconds`` after the end of the synthetic price histories."""
    return datetime(2025, 6, 28, tzinfo=UTC) + timedelta(seconds=seconds)


def write_rows(path, table_name, rows):
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    columns = {
        name: pa.array([row[i] for row in rows], ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(fields)
    }
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    temp_path = Path(path).with_name("_being_written")
    pq.write_table(pa.table(columns), temp_path)
    temp_path.rename(path)


def write_tables(data_dir, **tables):
    """Write all input tables from lists of tuples. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(Path(data_dir) / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def random_walk(n, seed=0):
    """Generate random-walk closing prices, rounded to multiples of 1/8 so that their sums are exact."""
    steps = np.random.default_rng(seed).normal(0, 0.015, n)
    return (np.round(800 * np.exp(np.cumsum(steps))) / 8 + 1).tolist()


def make_history(ticker, closes, last_day=LAST_DAY, fetched_at=None):
    """Build one bar per calendar day, ending on ``last_day``."""
    bars = []
    for i, close in enumerate(closes):
        base = close if close is not None else 50.0
        prices = (
            base + (i % 3 - 1) / 4,
            base + 1,
            base - 1,
            close,
            None if close is None else close * 0.75,
        )
        day = last_day - timedelta(len(closes) - 1 - i)
        bars.append(
            (ticker, day, *prices, 1000 + 37 * (i % 11), fetched_at or timestamp_at())
        )
    return bars


def read_output_table(spark, out_dir, name):
    """Read a job's output table the same way a downstream job would."""
    return Workspace(spark, out_dir).table(name).read()


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def read_json_documents(out_dir, name):
    """Read the JSON documents of the latest commit without using Spark."""
    latest_commit = max(Path(out_dir, name).glob("commit=*"))
    return [
        json.loads(line)
        for part in latest_commit.glob("*.json")
        for line in part.read_bytes().splitlines()
    ]


@contextmanager
def settings(spark, **values):
    """Temporarily override Spark session configs. Names omit the 'spark.sql.' prefix and use '_' in place of '.'."""
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(table_name, write_no=1, after_writing=False):
    """Crash the job on its n-th write to a table, either just after the write or midway, leaving a partial commit."""
    original_write = Table._write
    write_counter = itertools.count(1)

    def failing_write(table, *args):
        if table.name.split("/")[-1] != table_name or next(write_counter) != write_no:
            return original_write(table, *args)
        if after_writing:
            original_write(table, *args)
        else:
            partial_commit_dir = Path(table.path) / "commit=999999999-replace-00000000-"
            partial_commit_dir.mkdir(parents=True)
            # Simulate a Parquet file that was truncated mid-write.
            (partial_commit_dir / "part-00000.parquet").write_bytes(b"PAR1")
        raise SimulatedCrash("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_write", failing_write)
        yield
