"""Tests for output table reads and writes, and for input directory resolution."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from seriescast.execution import new_checkpoint_path
from seriescast.sources import tables
from seriescast.sources.inputs import InputTables
from seriescast.sources.tables import Workspace
from tests.support.tables import get_file_mtimes, stopping_at, read_output_table


@pytest.fixture
def rows(spark):
    return lambda **values: spark.createDataFrame(
        list(values.items()), "ticker string, run_id string"
    )


def content(df):
    return sorted(map(tuple, df.collect()))


def test_upsert_overwrites_by_key_and_is_idempotent_per_label(spark, out_dir, rows):
    table = Workspace(spark, out_dir).table("served_runs")
    table.replace(rows(a="1", b="1"))
    table.upsert(rows(b="2", c="2"), "second")
    reopened = Workspace(spark, out_dir).table("served_runs")
    assert content(reopened.upsert(rows(a="9"), "second")) == [("b", "2"), ("c", "2")]
    assert content(reopened.read()) == [("a", "1"), ("b", "2"), ("c", "2")]
    assert content(reopened.read(matching=rows(b="").select("ticker"))) == [("b", "2")]


def test_noop_writes_leave_files_unchanged(spark, out_dir, rows):
    table = Workspace(spark, out_dir).table("served_runs")
    table.replace(rows(a="1", b=None))
    mtimes_before = get_file_mtimes(out_dir)
    for write in (table.replace, table.merge, table.add_missing):
        assert content(write(rows(b=None, a="1"))) == [("a", "1"), ("b", None)]
    table.add_missing(rows(a="other"), "ticker")
    assert get_file_mtimes(out_dir) == mtimes_before


def test_merge_appends_only_changed_rows_and_preserves_existing_files(
    spark, out_dir, rows
):
    table = Workspace(spark, out_dir).table("served_runs")
    table.merge(rows(a="1", b="1", c="1"))
    mtimes_before = get_file_mtimes(out_dir)
    assert content(table.merge(rows(a="1", b=None, d="2"))) == [
        ("a", "1"),
        ("b", None),
        ("c", "1"),
        ("d", "2"),
    ]
    assert (
        mtimes_before.items() < get_file_mtimes(out_dir).items()
        and spark.read.parquet(table.path).count() == 5
    )


def test_merge_into_subset_returns_subset_and_preserves_other_rows(
    spark, out_dir, rows
):
    table = Workspace(spark, out_dir).table("served_runs")
    table.merge(rows(a="1", b="1", c="1", z="1"))
    subset_df = table.merge(
        rows(a="1", b=None, d="2"), present=rows(a="1", b="1", c="1")
    )
    assert content(subset_df) == [("a", "1"), ("b", None), ("c", "1"), ("d", "2")]
    assert (
        content(table.read()) == [*content(subset_df), ("z", "1")]
        and spark.read.parquet(table.path).count() == 6
    )


def test_partial_writer_writes_only_changes_and_tracks_its_own_writes(
    spark, out_dir, rows
):
    table = Workspace(spark, out_dir).table("served_runs")
    table.merge(rows(a="1", b="1", z="1"))
    writer = tables.PartialTableWriter(table, rows(a="1", b="1"))
    writer.merge(rows(a="1", b=None, c="2"))
    mtimes_before = get_file_mtimes(out_dir)
    writer.merge(rows(b=None))
    writer.add_missing(rows(a="9", c="9"), "ticker")
    assert get_file_mtimes(out_dir) == mtimes_before
    writer.merge(rows(b="1"))
    assert content(table.read()) == [("a", "1"), ("b", "1"), ("c", "2"), ("z", "1")]
    assert spark.read.parquet(table.path).count() == 6


@pytest.mark.parametrize(
    ("name", "n_rows_written"), [("served_runs", 4 + 3), ("runs", 4)]
)
def test_only_summary_tables_are_compacted(
    spark, out_dir, rows, monkeypatch, name, n_rows_written
):
    monkeypatch.setattr(tables, "UPSERTS_PER_SUMMARY", 3)
    table = Workspace(spark, out_dir).table(name)
    for key in "abccdd":
        table.upsert(rows(**{key: key}), label=key)
    assert content(read_output_table(spark, out_dir, name)) == [
        (key, key) for key in "abcd"
    ]
    assert spark.read.parquet(table.path).count() == n_rows_written


def test_replace_discards_previous_rows_and_labels(spark, out_dir, rows):
    table = Workspace(spark, out_dir).table("served_runs")
    table.upsert(rows(a="1"), "batch-0")
    assert content(table.replace(rows(z="1"))) == [("z", "1")]
    Workspace(spark, out_dir).table("served_runs").upsert(rows(a="again"), "batch-0")
    assert content(read_output_table(spark, out_dir, "served_runs")) == [
        ("a", "again"),
        ("z", "1"),
    ]


def test_incomplete_commit_is_not_visible_to_readers(spark, out_dir, rows):
    Workspace(spark, out_dir).publish(anything=rows(a="1"))
    with stopping_at("anything"):
        Workspace(spark, out_dir).publish(anything=rows(a="2"))
    assert content(read_output_table(spark, out_dir, "anything")) == [("a", "1")]


def test_raises_on_undeclared_key_or_missing_table(spark, out_dir, rows):
    with pytest.raises(ValueError, match="no declared key"):
        Workspace(spark, out_dir).table("anything").upsert(rows(a="1"))
    with pytest.raises(FileNotFoundError):
        read_output_table(spark, out_dir, "anything")
    with pytest.raises(FileNotFoundError):
        InputTables(spark, out_dir)["stocks"]
    assert InputTables(spark, out_dir).or_empty("stocks").isEmpty()


def test_input_table_is_read_from_first_directory_containing_it(
    spark, awkward_dir, out_dir, rows
):
    Workspace(spark, out_dir).publish(
        stocks=rows(a="name").toDF("ticker", "stock_name")
    )
    inputs = InputTables(spark, [out_dir, awkward_dir])
    assert content(inputs["stocks"]) == [("a", "name")] and not inputs["runs"].isEmpty()


def test_checkpoint_dir_is_used_when_set_and_required_on_cluster(spark):
    assert new_checkpoint_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_checkpoint_path(cluster_session)


def test_read_where_filters_on_latest_version_of_each_row(spark, out_dir):
    table = Workspace(spark, out_dir).table("saved_models")
    schema = "run_id string, artifact_path string, x int"
    predicate = F.col("artifact_path") == "best"
    initial_rows = [
        ("kept", "best", 1),
        ("lost", "best", 2),
        ("blanked", "best", 3),
        ("won", "trial", 4),
        ("new", "best", 5),
    ]
    table.upsert(spark.createDataFrame(initial_rows, schema))
    assert sorted(row.x for row in table.read_where(predicate).collect()) == [
        1,
        2,
        3,
        5,
    ]
    updated_rows = [
        ("lost", "trial", 6),
        ("blanked", None, 7),
        ("new", "best", None),
        ("won", "best", 8),
    ]
    table.upsert(spark.createDataFrame(updated_rows, schema))
    assert sorted(table.read_where(predicate).collect()) == [
        initial_rows[0],
        *updated_rows[2:],
    ]
