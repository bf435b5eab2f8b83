"""Reports on logged hyperparameter searches: trial results, best trials, pruning and hyperparameter effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.execution import materialize
from seriescast.functions.numbers import finite_or_null, is_finite, parse_integer
from seriescast.operators import pruning, runlog
from seriescast.operators.skew import (
    exact_median,
    join_on_nullable_key,
    salted_join,
    compute_value_ranks,
)
from seriescast.settings import FINISHED, HYPERPARAM_NAMES
from seriescast.sources.inputs import Folders, InputTables

HIGH_LEARNING_RATE = 0.001


def search_trials(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each trial with its parent search, start order, hyperparameters and last-epoch validation loss."""
    return runlog.get_ordered_trials(
        InputTables(spark, data_dir), HYPERPARAM_NAMES
    ).select(
        "run_id",
        "parent_run_id",
        "ticker",
        "trial_order",
        "status",
        "parent_status",
        *HYPERPARAM_NAMES,
        "score",
        "complete",
    )


def best_trial(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return each search's best trial by logged loss, with its hyperparameters, ignoring the search's reported best."""
    best_trials = runlog.get_best_trials(
        runlog.get_ordered_trials(InputTables(spark, data_dir), HYPERPARAM_NAMES)
    )
    return best_trials.select(
        "parent_run_id",
        "ticker",
        "n_complete",
        "run_id",
        "trial_order",
        "score",
        *HYPERPARAM_NAMES,
    )


def search_claims_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Reconcile each finished search's reported trial number, loss and hyperparameters with its actual best trial.

    Serving and retraining rely on the reported values, so a mismatch affects both.
    """
    tables = InputTables(spark, data_dir)
    reported_param_names = list(runlog.BEST_SETTINGS)
    searches = runlog.get_searches(
        tables, ["best_trial_number"], reported_param_names, ["best_val_loss"]
    )
    reported_results = searches.where(F.col("status") == FINISHED).select(
        F.col("run_id").alias("parent_run_id"),
        parse_integer(F.col("best_trial_number")).alias("claimed_trial"),
        F.col("best_val_loss").alias("claimed_loss"),
        *reported_param_names,
    )
    hyperparams_match = " AND ".join(
        f"{reported} = {actual}" for reported, actual in runlog.BEST_SETTINGS.items()
    )
    best_trials = runlog.get_best_trials(
        runlog.get_ordered_trials(tables, HYPERPARAM_NAMES)
    )
    return best_trials.join(reported_results, "parent_run_id").selectExpr(
        "parent_run_id",
        "ticker",
        "claimed_trial",
        "trial_order AS winning_trial",
        "claimed_loss",
        "score AS winning_loss",
        "claimed_trial <=> trial_order AS trial_agrees",
        "claimed_loss <=> score AS loss_agrees",
        f"({hyperparams_match}) IS TRUE AS settings_agree",
    )


def loss_leaderboard(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Rank all listed stocks by the final validation loss of the best trial in the search used for serving.

    Stocks without such a trial get status 'FAILED'.
    """
    tables = InputTables(spark, data_dir)
    best_searches = runlog.get_best_searches(tables).selectExpr(
        "ticker", "stock_name", "run_id AS parent_run_id"
    )
    best_trials = runlog.get_best_trials(
        runlog.get_scored_trials(tables, metrics=["train_loss"])
    )
    leaderboard = materialize(
        join_on_nullable_key(best_searches, best_trials, "parent_run_id").selectExpr(
            "ticker",
            "stock_name",
            "if(run_id IS NULL, 'FAILED', 'OK') AS status",
            "run_id",
            "train_loss AS final_train_loss",
            "score AS final_val_loss",
        )
    )
    ranks = compute_value_ranks(leaderboard, [], "final_val_loss").selectExpr(
        "final_val_loss", "below + 1 AS place"
    )
    return salted_join(leaderboard, ranks, "final_val_loss", ["ticker"]).select(
        *leaderboard.columns, "place"
    )


def median_pruning_replay(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Replay median pruning over logged searches to show which trials would be pruned and at which epoch."""
    tables = InputTables(spark, data_dir)
    return pruning.replay(
        runlog.get_ordered_trials(tables), runlog.get_epoch_metrics(tables, "val_loss")
    )


def best_epoch_ranking(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report whether ranking trials by best-epoch loss instead of last-epoch loss changes each search's best trial."""
    tables = InputTables(spark, data_dir)
    best_epochs = (
        runlog.get_epoch_metrics(tables, "val_loss")
        .where(is_finite("val_loss"))
        .groupBy("run_id")
        .agg(F.min(F.struct("val_loss", "epoch")).alias("low"))
    )
    best_epoch_agg = F.min(
        F.struct("low.val_loss", "start_ts", "run_id", "low.epoch")
    ).alias("by_best")
    best_trials = runlog.get_best_trials(
        runlog.get_scored_trials(tables).join(best_epochs, "run_id"), best_epoch_agg
    )
    return best_trials.join(runlog.get_search_ids(tables), "parent_run_id").selectExpr(
        "parent_run_id",
        "run_id AS last_epoch_winner",
        "score AS last_epoch_loss",
        "by_best.run_id AS best_epoch_winner",
        "by_best.epoch AS best_epoch",
        "by_best.val_loss AS best_epoch_loss",
        "by_best.run_id != run_id AS winner_changes",
    )


def refit_gap(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare each finished search's refitted model with its best trial, and flag refits with a higher RMSE."""
    tables = InputTables(spark, data_dir)
    refits = (
        runlog.get_searches(tables, metrics=["best_model_rmse", "best_model_r2"])
        .where(F.col("status") == FINISHED)
        .selectExpr("run_id AS parent_run_id", "best_model_rmse", "best_model_r2")
    )
    return (
        runlog.get_best_trials(
            runlog.get_scored_trials(tables, metrics=["final_rmse", "final_r2"])
        )
        .join(refits, "parent_run_id")
        .select(
            "parent_run_id",
            "run_id",
            finite_or_null("final_rmse").alias("trial_rmse"),
            finite_or_null("best_model_rmse").alias("refit_rmse"),
            finite_or_null("final_r2").alias("trial_r2"),
            finite_or_null("best_model_r2").alias("refit_r2"),
        )
        .selectExpr(
            "*",
            "try_divide(refit_rmse, trial_rmse) AS rmse_ratio",
            "refit_rmse > trial_rmse AS refit_worse",
        )
    )


def setting_effects(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Aggregate win counts and relative loss across all searches by layer count, batch size and learning-rate band.

    ``median_ratio`` is the exact median of each trial's score divided by the best score in its search.
    """
    tables = InputTables(spark, data_dir)
    group_cols = ["num_layers", "batch_size", "lr_band"]
    lr = F.col("lr")
    completed_trials = materialize(
        runlog.get_scored_trials(tables, ["num_layers", "batch_size", "lr"]).where(
            "complete"
        )
    )
    best_trials = (
        runlog.get_best_trials(completed_trials)
        .join(runlog.get_search_ids(tables), "parent_run_id")
        .selectExpr("parent_run_id", "run_id AS winner", "score AS winning_score")
    )
    score_ratios = materialize(
        salted_join(completed_trials, best_trials, "parent_run_id", ["run_id"], "inner")
        .withColumn(
            "lr_band",
            F.when(lr < HIGH_LEARNING_RATE, "low").when(lr.isNotNull(), "high"),
        )
        .dropna(subset=group_cols)
        .selectExpr(
            *group_cols,
            "run_id = winner AS won",
            "if(winning_score > 0, score / winning_score, NULL) AS ratio",
        )
    )
    counts = score_ratios.groupBy(group_cols).agg(
        F.count("*").alias("n_trials"), F.count_if("won").alias("n_wins")
    )
    return counts.join(
        exact_median(score_ratios, group_cols, "ratio", "median_ratio"),
        group_cols,
        "left",
    )
