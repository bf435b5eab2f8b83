"""Output tables built on plain Spark writes that never overwrite or delete files from earlier runs.

Each write goes to a new directory ``TABLE/commit=NUMBER-KIND-ATTEMPT-LABEL`` and becomes visible only once Spark has
written its ``_SUCCESS`` marker. ``replace``, ``merge`` and ``add_missing`` skip the write if the table would not
change, so reruns are idempotent. A table supports only one writer job at a time.
"""

from __future__ import annotations

import uuid
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seriescast.execution import (
    materialize,
    create_empty_df,
    new_checkpoint_path,
    run_concurrently,
    union_all,
)
from seriescast.sources.files import glob_paths
from seriescast.sources.layouts import TABLE_LAYOUTS, TableLayout

UPSERTS_PER_SUMMARY = 64


class Commit(NamedTuple):
    """A completed write. An 'add' commit holds incremental rows; a 'replace' commit holds a full snapshot."""

    number: str
    kind: str
    attempt: str
    label: str


class Table:
    """A snapshot of table ``name`` in ``folder`` taken when opened, plus any writes made through this instance."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: StructType | str | None = None,
    ):
        self.spark = spark
        self.name = name
        self.path = f"{folder}/{name}"
        self._layout = TABLE_LAYOUTS.get(name, TableLayout())
        self._schema = schema
        markers = glob_paths(spark, f"{self.path}/commit=*/_SUCCESS")
        commits = [
            Commit(*marker.split("/")[-2].removeprefix("commit=").split("-", 3))
            for marker in markers
        ]
        self._commits = commits[
            max(
                (i for i, commit in enumerate(commits) if commit.kind != "add"),
                default=0,
            ) :
        ]

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._commits)

    def version(self) -> str:
        """Return the table's current version ID. Later versions sort higher."""
        return f"{self._commits[-1].number}-{self._commits[-1].attempt}"

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        if self.exists() and self.read().dtypes == df.dtypes:
            df = materialize(df)
            if _compute_checksum(df) == _compute_checksum(self.read()):
                return self.read()
        self._commits = [self._write(df, "replace")]
        return self.read()

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df`` and return the written rows. If ``label`` is already committed, return those rows instead."""
        return self._scan(
            self._labelled(label) or [self._write(df, "add", label)]
        ).drop("commit")

    def upsert(self, df: DataFrame, label: str = "") -> DataFrame:
        """Like ``append``, but supersede older rows with the same key. ``df`` must have at most one row per key."""
        if not self._layout.key:
            raise ValueError(f"Table {self.name!r} has no declared key.")
        if (
            self._layout.is_summary
            and len(self._commits) >= UPSERTS_PER_SUMMARY
            and not self._labelled(label)
        ):
            self._commits = [self._write(self.read(), "replace")]
        return self.append(df, label)

    def merge(self, df: DataFrame, present: DataFrame | None = None) -> DataFrame:
        """Upsert only new or changed rows and return the updated table.

        ``present`` is a subset of the table that includes all existing rows for the keys in ``df``. If given, the
        table is not rescanned and only the updated subset is returned.
        """
        if not self.exists():
            return self.upsert(df)
        if present is None:
            return self._extend(self._changes(df, self.read()))
        partial_writer = PartialTableWriter(self, present)
        partial_writer.merge(df)
        return partial_writer.read()

    def add_missing(
        self, df: DataFrame, key: str | list[str] | None = None
    ) -> DataFrame:
        """Append rows not yet in the table, matching on ``key`` or else all columns, and return the updated table."""
        if not self.exists():
            return self.append(df)
        return self._extend(_find_missing_rows(df, self.read(), key))

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has a declared schema but no commits.

        ``matching`` holds a subset of the key columns and is applied as a semi join before deduplicating by key.
        """
        commits = list(self._commits)
        if not commits:
            if self._schema is None:
                raise FileNotFoundError(f"No table has been written at {self.path}.")
            return create_empty_df(self.spark, self._schema)
        df = self._scan(commits)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi").select(df.columns)
        return (
            self._winners(df)
            if len(commits) > 1 and self._layout.key
            else df.drop("commit")
        )

    def read_where(self, condition: Column) -> DataFrame:
        """Read the current rows that match ``condition``.

        Non-matching rows can still supersede matching ones. Detecting that requires only their key and version, so
        their other columns are pruned.
        """
        commits = list(self._commits)
        if len(commits) < 2 or not self._layout.key:
            return self.read().where(condition)
        df = self._scan(commits)
        matched_df = df.where(condition).withColumn("_wanted", F.lit(True))
        unmatched_df = df.where(~condition.eqNullSafe(True)).select(
            *self._layout.key, *self._version(df), "commit"
        )
        return (
            self._winners(union_all([matched_df, unmatched_df]))
            .where("_wanted")
            .drop("_wanted")
        )

    def _changes(self, df: DataFrame, present: DataFrame) -> DataFrame:
        key = list(self._layout.key)
        version_cols = self._version(df)
        comparison_struct = F.struct(*(version_cols or df.columns))
        existing_df = present.select(*key, comparison_struct.alias("_stored"))
        is_update = (
            comparison_struct > F.col("_stored")
            if version_cols
            else comparison_struct != F.col("_stored")
        )
        return (
            df.join(existing_df, key, "left")
            .where(F.isnull("_stored") | is_update)
            .select(df.columns)
        )

    def _extend(self, df: DataFrame) -> DataFrame:
        if not (df := materialize(df)).isEmpty():
            self.append(df)
        return self.read()

    def _labelled(self, label: str) -> list[Commit]:
        return [commit for commit in self._commits if label and commit.label == label]

    def _version(self, df: DataFrame) -> list[str]:
        return [name for name in self._layout.version if name in df.columns]

    def _winners(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key. Rows with equal versions are duplicates, so per-column ``max_by`` is safe."""
        key = self._layout.key
        columns = df.drop("commit").columns
        version_cols = self._version(df) or [
            F.substring_index("commit", "-", 1).cast("int")
        ]
        sort_key = (
            version_cols[0] if len(version_cols) == 1 else F.struct(*version_cols)
        )
        agg_exprs = [
            F.max_by(name, sort_key).alias(name) for name in columns if name not in key
        ]
        return df.groupBy(*key).agg(*agg_exprs).select(columns)

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/commit={'-'.join(commit)}"

    def _write(self, df: DataFrame, kind: str, label: str = "") -> Commit:
        commit_number = max(
            (int(commit.number) + 1 for commit in self._commits), default=0
        )
        commit = Commit(f"{commit_number:09d}", kind, uuid.uuid4().hex[:8], label)
        layout = self._layout
        writer = df.write.options(**layout.options).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(
            self._folder(commit), layout.format, partitionBy=layout.partition_by
        )
        self._schema = df.schema
        self._commits.append(commit)
        return commit

    def _scan(self, commits: list[Commit]) -> DataFrame:
        """Read the given commits, exposing each row's commit directory as the ``commit`` partition column."""
        reader = self.spark.read.format(self._layout.format).options(
            basePath=self.path, **self._layout.options
        )
        paths = [self._folder(commit) for commit in commits]
        if self._schema is None:
            # Infer the schema from the last commit, or from all if partitioned: empty partitioned writes have no files.
            self._schema = (
                reader.load(paths if self._layout.partition_by else paths[-1])
                .drop("commit")
                .schema
            )
        return reader.load(paths, schema=self._schema)


class PartialTableWriter:
    """Write a subset of a table's keys without scanning it, given the existing rows for those keys in ``present``.

    Incoming rows are compared only with ``present`` and with earlier writes through this instance, so no other writer
    may modify the same keys in the meantime.
    """

    def __init__(self, table: Table, present: DataFrame):
        self._table, self._parts = table, [present]

    def merge(self, df: DataFrame) -> None:
        """Upsert only new or changed rows."""
        self._extend(self._table._changes(df, self.read()))

    def add_missing(self, df: DataFrame, key: str | list[str] | None = None) -> None:
        """Append rows not yet in the table, matching on ``key`` or else all columns."""
        self._extend(_find_missing_rows(df, self.read(), key))

    def read(self) -> DataFrame:
        """Return the current rows for this writer's keys."""
        df = union_all(
            part_df.withColumn("commit", F.lit(str(i)))
            for i, part_df in enumerate(self._parts)
        )
        return (
            self._table._winners(df)
            if len(self._parts) > 1 and self._table._layout.key
            else df.drop("commit")
        )

    def _extend(self, df: DataFrame) -> None:
        if not (df := materialize(df)).isEmpty():
            self._parts.append(self._table.append(df))


def _find_missing_rows(
    df: DataFrame, present: DataFrame, key: str | list[str] | None
) -> DataFrame:
    missing_df = df.join(present, key, "left_anti") if key else df.subtract(present)
    return missing_df.select(df.columns)


def _compute_checksum(df: DataFrame) -> Row:
    """Compute an order-independent checksum of all rows."""
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    return df.agg(F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first()


class Workspace:
    """A job's output directory. Defaults to a new directory under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_checkpoint_path(spark)

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        """Open a table. Passing a ``schema`` allows it to be read before its first write."""
        return Table(self.spark, self.folder, name, schema)

    def publish_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Replace the named tables concurrently and return their stored contents by name."""
        write_tasks = [
            partial(self.table(name).replace, df) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))

    def publish(self, **tables: DataFrame) -> DataFrame:
        """Like ``publish_all``, but return only the first table."""
        return next(iter(self.publish_all(**tables).values()))
