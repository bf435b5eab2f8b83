"""Batch and streaming readers for the input tables."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from seriescast.execution import create_empty_df
from seriescast.functions.naming import EXPERIMENT_PREFIX, EXPERIMENT_PREFIX_KEY
from seriescast.sources.files import glob_paths, read_downloads, read_run_store
from seriescast.sources.schemas import SCHEMAS, get_column_names
from seriescast.sources.tables import Table

Folders = str | Sequence[str]

# Readers for the tables that can also be supplied as a directory of raw files.
FOLDER_READERS = {"bar_files": read_downloads, "store_files": read_run_store}


class InputTables:
    """Look up input tables by name, e.g. ``InputTables(spark, folder)["daily_bars"]``.

    A table can be stored as ``NAME.parquet``, as the output of an upstream job, or as raw files under ``NAME``.
    Directories are searched in order and the first match is used, so one job's output can override the raw data for
    the next job. Each table's files are listed once, so all parts of a job see the same snapshot.

    ``prefix`` is the name prefix of the stocks' experiments and defaults to the value in the session config.
    """

    def __init__(
        self, spark: SparkSession, folders: Folders, prefix: str | None = None
    ):
        self.spark = spark
        self.prefix = (
            spark.conf.get(EXPERIMENT_PREFIX_KEY, EXPERIMENT_PREFIX)
            if prefix is None
            else prefix
        )
        self.folders = (
            [str(folders)]
            if isinstance(folders, str | os.PathLike)
            else list(map(str, folders))
        )
        self._opened: dict[str, DataFrame] = {}
        self._outputs: dict[str, Table] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def or_empty(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame if it does not exist yet."""
        try:
            return self[name]
        except FileNotFoundError:
            return create_empty_df(self.spark, SCHEMAS[name])

    def where(self, name: str, condition: Column) -> DataFrame:
        """Filter a table by ``condition``. For job outputs, the filter is evaluated before deduplicating by key."""
        df = self[name]
        if name in self._outputs:
            return self._outputs[name].read_where(condition).select(df.columns)
        return df.where(condition)

    def with_tables(self, **tables: DataFrame | Table) -> InputTables:
        """Return a copy of these inputs with the given tables overridden."""
        inputs = InputTables(self.spark, self.folders, self.prefix)
        outputs = {
            name: table for name, table in tables.items() if isinstance(table, Table)
        }
        inputs._opened = (
            self._opened
            | tables
            | {name: table.read() for name, table in outputs.items()}
        )
        inputs._outputs = {
            name: table for name, table in self._outputs.items() if name not in tables
        } | outputs
        return inputs

    def _open(self, name: str) -> DataFrame:
        for folder in self.folders:
            if glob_paths(self.spark, path := f"{folder}/{name}.parquet"):
                return self.spark.read.schema(SCHEMAS[name]).parquet(path)
            if (table := Table(self.spark, folder, name)).exists():
                self._outputs[name] = table
                return table.read().select(get_column_names(name))
            if name in FOLDER_READERS and glob_paths(self.spark, table.path):
                return FOLDER_READERS[name](self.spark, table.path)
        raise FileNotFoundError(f"No table {name!r} in {', '.join(self.folders)}.")


def read_stream(
    spark: SparkSession, folder: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in a directory, using the declared schema of ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(str(folder))
    )
