"""Streaming jobs that track training progress and select served runs from the metric log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.execution import materialize
from seriescast.functions.numbers import finite_or_null, is_finite
from seriescast.operators import runlog
from seriescast.operators.skew import first_row_per_key, salted_join
from seriescast.sources.inputs import Folders, InputTables
from seriescast.sources.tables import Workspace
from seriescast.streaming.runner import RunningStream, start

SERVED_RUNS_SCHEMA = (
    "ticker string, run_id string, best_val_loss double, n_candidates bigint"
)


def keep_progress(
    metric_lines: DataFrame, out_dir: str | None = None, every: str | None = None
) -> RunningStream:
    """Upsert each run's epoch count, latest and lowest validation loss and divergence flag into ``training_progress``.

    The state store holds one aggregate row per run and one deduplication key per epoch. Duplicate lines cannot change a
    minimum or a maximum, and only the first line of each epoch is counted.
    """
    val_losses = metric_lines.where("metric_key = 'val_loss'")
    new_epochs = (
        val_losses.select("run_id", "step")
        .distinct()
        .selectExpr("run_id", "true AS new_epoch")
    )
    latest_point = runlog.latest_metric_point(F.isnull("new_epoch"))
    progress = (
        val_losses.unionByName(new_epochs, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            F.count("new_epoch").alias("n_epochs"),
            latest_point["step"].alias("last_epoch"),
            latest_point["metric_value"].alias("last_val_loss"),
            F.min(finite_or_null("metric_value")).alias("lowest_val_loss"),
            F.bool_or(~is_finite("metric_value")).alias("diverged"),
            F.max("logged_at").alias("last_seen"),
        )
    )
    workspace = Workspace(metric_lines.sparkSession, out_dir)
    table = workspace.table("training_progress", progress.schema)

    # Upsert replayed micro-batches too: the upsert is idempotent, and running it makes Spark commit the batch's state.
    return start(
        progress,
        workspace,
        "progress",
        lambda batch_df, _: table.upsert(batch_df),
        table.read,
        every,
    )


def keep_served_runs(
    metric_lines: DataFrame,
    data_dir: Folders,
    out_dir: str | None = None,
    every: str | None = None,
) -> RunningStream:
    """Upsert each stock's search run with the lowest logged loss into ``served_runs``.

    A newly logged loss replaces the previous one even if it is worse, so ``search_losses`` stores the latest loss of
    every search run, and the best run of each affected stock is recomputed from all of its candidates.
    """
    workspace = Workspace(metric_lines.sparkSession, out_dir)
    inputs = InputTables(workspace.spark, data_dir)
    stocks = runlog.with_experiment(
        inputs["stocks"], inputs["experiments"], inputs.prefix
    )
    searches = salted_join(
        runlog.get_searches(inputs),
        stocks,
        "experiment_id",
        ["run_id"],
        "inner",
        counted_in=inputs["runs"],
    )
    candidates = materialize(searches.select("ticker", "run_id", "start_ts"))
    losses_table = workspace.table("search_losses")
    served_table = workspace.table("served_runs", SERVED_RUNS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        latest_points = batch_df.groupBy("run_id").agg(
            runlog.latest_metric_point().alias("line")
        )
        latest_losses = latest_points.selectExpr(
            "run_id",
            "line.step",
            "line.logged_at",
            "line.metric_value AS best_val_loss",
        )
        affected_tickers = (
            losses_table.upsert(latest_losses.join(candidates, "run_id"), batch_label)
            .select("ticker")
            .distinct()
        )
        n_candidates = F.count("*").alias("n_candidates")
        best_runs = first_row_per_key(
            losses_table.read(matching=affected_tickers),
            "ticker",
            runlog.order_by_lowest_loss(),
            n_candidates,
        )
        served_table.upsert(
            best_runs.select("ticker", "run_id", "best_val_loss", "n_candidates"),
            batch_label,
        )

    return start(
        metric_lines.where("metric_key = 'best_val_loss'"),
        workspace,
        "served",
        process_batch,
        served_table.read,
        every,
    )
