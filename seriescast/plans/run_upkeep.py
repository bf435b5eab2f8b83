"""Maintenance jobs that migrate experiment names and export the run log for other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.execution import materialize
from seriescast.operators import runlog
from seriescast.operators.renaming import with_new_names
from seriescast.operators.store_export import store_files
from seriescast.sources.files import write_tree
from seriescast.sources.inputs import Folders, InputTables
from seriescast.sources.schemas import SCHEMAS, get_column_names
from seriescast.sources.tables import Workspace


def migrate_experiments(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    prefix: str = "Production",
) -> DataFrame:
    """Rename experiments using ``prefix`` and their stocks' current names, so that lookups find their runs again.

    ``action`` is 'renamed', 'kept' if the experiment already has the target name, 'superseded' if another experiment
    gets that name, or 'unmatched' if it matches no listed stock. Writes ``experiments``, changing only the names. The
    job is idempotent because reruns start from the previously written names. Pass the same ``prefix`` to downstream
    jobs that read the table.
    """
    tables = InputTables(spark, data_dir)
    target_table = Workspace(spark, out_dir).table(
        "experiments", SCHEMAS["experiments"]
    )
    joined = (
        tables["experiments"]
        .alias("given")
        .join(target_table.read().alias("written"), "experiment_id", "full")
    )
    current = joined.select(
        "experiment_id",
        F.coalesce("written.experiment_name", "given.experiment_name").alias(
            "experiment_name"
        ),
        *[
            F.coalesce(f"given.{name}", f"written.{name}").alias(name)
            for name in ("creation_ts", "lifecycle")
        ],
    )
    renames = with_new_names(
        materialize(current),
        tables["stocks"],
        runlog.get_searches(tables, tags=["ticker"]),
        prefix,
    )
    target_table.replace(
        renames.withColumn("experiment_name", F.col("new_name")).select(
            get_column_names("experiments")
        )
    )
    return renames.selectExpr(
        "experiment_id", "experiment_name AS old_name", "ticker", "action", "new_name"
    )


def export_run_store(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    as_tree: bool = False,
) -> DataFrame:
    """Export the full run log as run-store files that round-trip through the import jobs.

    Overwrites ``store_files`` and ``unexported_files``. The latter holds entries whose ID or key is not a valid file
    name, or whose run or experiment is unknown. Timestamps are floored to milliseconds. If ``as_tree`` is set, the
    files are also written as a directory tree under ``store_trees/VERSION/store_files``; the version increases whenever
    the export changes.
    """
    workspace = Workspace(spark, out_dir)
    files = store_files(InputTables(spark, data_dir))
    published = workspace.publish(
        store_files=files.where("reason IS NULL").select(
            "file_path", "modified_at", "body", "kind", "n_points"
        ),
        unexported_files=files.where("reason IS NOT NULL").drop(
            "file_path", "modified_at"
        ),
    )
    if as_tree:
        write_tree(
            published,
            f"{workspace.folder}/store_trees/{workspace.table('store_files').version()}/store_files",
        )
    return published.select("file_path", "kind", "body", "n_points")
