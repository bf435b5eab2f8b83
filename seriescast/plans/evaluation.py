"""Jobs that evaluate saved models and detect scaler drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.execution import materialize, run_concurrently, repartition_by_key
from seriescast.functions.calendar import to_utc_date
from seriescast.functions.errors import (
    error_measures,
    mae,
    measures_text,
    rmse,
    sign_accuracy,
)
from seriescast.operators import runlog, serving
from seriescast.operators.bars import repartition_by_ticker, deduplicate_file_bars
from seriescast.operators.features import build_features
from seriescast.operators.sequences import SequenceExtent
from seriescast.operators.skew import first_row_per_key, salted_join
from seriescast.plans.readers import read_bars, read_listed_histories, read_ready_stocks
from seriescast.settings import BATCH_SIZE, MAX_HORIZON
from seriescast.sources.bar_files import select_valid_bars, parse_lines
from seriescast.sources.inputs import Folders, InputTables
from seriescast.sources.tables import Workspace


def _score_ready_stocks(
    spark: SparkSession, data_dir: Folders, extent: SequenceExtent = SequenceExtent.ALL
) -> DataFrame:
    return serving.score(read_ready_stocks(InputTables(spark, data_dir), extent))


def score_sequences(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Score all sequences of each servable stock with its best model and return actual and predicted prices.

    Writes ``scores``.
    """
    scores = _score_ready_stocks(spark, data_dir).select(
        "ticker", "bar_date", "split", "run_id", "actual", "predicted"
    )
    return Workspace(spark, out_dir).publish(scores=scores)


def evaluation_report(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Compute each served model's error metrics on the training and validation splits, using unscaled prices.

    Writes ``evaluation``, which also includes a text summary of each row.
    """
    report = (
        _score_ready_stocks(spark, data_dir)
        .groupBy("ticker", "split")
        .agg(*error_measures())
    )
    return (
        Workspace(spark, out_dir)
        .publish(evaluation=report.withColumn("text", measures_text()))
        .drop("text")
    )


def batch_losses(
    spark: SparkSession, data_dir: Folders, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute each served model's batch, running and epoch loss on scaled values, as in training.

    Running and epoch loss are unweighted means of batch losses, so a partial last batch counts as much as a full one.
    """
    batch_no = F.expr(
        f"int(if(split = 'train', seq_idx, seq_idx - n_train) div {batch_size})"
    )
    error = F.col("output").cast("double") - F.col("y")
    epoch_window = Window.partitionBy("ticker", "split")
    return (
        _score_ready_stocks(spark, data_dir)
        .groupBy("ticker", "split", batch_no.alias("batch_no"))
        .agg(F.count("*").alias("n"), F.avg(error * error).alias("batch_loss"))
        .withColumn(
            "running_loss", F.avg("batch_loss").over(epoch_window.orderBy("batch_no"))
        )
        .withColumn("epoch_loss", F.avg("batch_loss").over(epoch_window))
    )


def model_versus_last_close(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compare each stock's model with a naive previous-close baseline and report its directional accuracy."""
    previous_close = F.col("previous")
    return (
        _score_ready_stocks(spark, data_dir, SequenceExtent.HELD_OUT)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n"),
            rmse().alias("model_rmse"),
            rmse(previous_close).alias("last_close_rmse"),
            F.try_divide(rmse(), rmse(previous_close)).alias("rmse_ratio"),
            sign_accuracy(previous_close).alias("move_accuracy"),
        )
    )


def feature_reliance(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Measure feature importance for each served model by ablation, replacing each feature with its training mean.

    ``rmse`` is the validation error with the feature ablated, ``base_rmse`` is the baseline error, and ``mean_shift``
    is the mean absolute change in predicted price. Forecasts hold every feature except the close constant, so they are
    best suited to models that rely only on the close.
    """
    scores = serving.score_feature_ablation(
        read_ready_stocks(InputTables(spark, data_dir), SequenceExtent.ALL)
    )
    return scores.groupBy("ticker", "feature", "neutral").agg(
        F.count("*").alias("n_val"),
        rmse(F.col("unchanged")).alias("base_rmse"),
        rmse().alias("rmse"),
        F.avg(F.abs(F.col("predicted") - F.col("unchanged"))).alias("mean_shift"),
    )


def rescore_saved_models(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Score the models from all searches and trials on the current validation data and flag the best per stock.

    Logged losses come from different dates and scales, so the ``served`` model may differ from the ``is_best`` model.
    Scoring is partitioned by run to avoid skew from stocks with many models. Writes ``model_comparison`` and
    ``unusable_models``.
    """
    tables = InputTables(spark, data_dir, prefix)
    models = tables["saved_models"]
    runs, series, best_searches = run_concurrently(
        spark,
        lambda: materialize(
            runlog.get_stock_runs(tables).join(models, "run_id", "left_semi")
        ),
        lambda: materialize(
            serving.build_stock_series(
                read_listed_histories(tables), SequenceExtent.HELD_OUT
            )
        ),
        lambda: materialize(
            runlog.get_best_searches(tables).selectExpr(
                "ticker", "run_id AS chosen_run_id"
            )
        ),
    )
    model_inputs = repartition_by_key(models, "run_id").join(
        salted_join(runs, series, "ticker", ["run_id"], "inner"), "run_id"
    )
    validated_inputs = model_inputs.withColumn(
        "weights", F.when(serving.is_valid_network(), F.col("weights"))
    )
    prediction_pairs = F.arrays_zip(
        F.col("val_actuals").alias("actual"),
        F.col("val_predictions").alias("predicted"),
    )
    metrics = materialize(
        serving.with_validation_predictions(validated_inputs)
        .select("ticker", "run_id", "artifact_path", F.inline_outer(prediction_pairs))
        .groupBy("ticker", "run_id", "artifact_path")
        .agg(F.count("actual").alias("n_val"), rmse().alias("rmse"), mae().alias("mae"))
    )
    scored_models = metrics.where("n_val > 0")
    best_models = first_row_per_key(scored_models, "ticker", ["rmse", "run_id"])
    best_runs = best_models.selectExpr(
        "ticker", "run_id AS best_id", "rmse AS lowest_rmse"
    )
    comparison = salted_join(
        scored_models, best_runs.join(best_searches, "ticker"), "ticker", ["run_id"]
    ).selectExpr(
        *scored_models.columns,
        "run_id = chosen_run_id AND artifact_path = 'best_model' AS served",
        "lowest_rmse",
        "run_id = best_id AS is_best",
    )
    unusable_models = metrics.where("n_val = 0").select(
        "ticker", "run_id", "artifact_path"
    )
    return Workspace(spark, out_dir).publish(
        model_comparison=comparison, unusable_models=unusable_models
    )


def forecast_backtest(
    spark: SparkSession, data_dir: Folders, n_days: int = MAX_HORIZON
) -> DataFrame:
    """Backtest forecasts from every validation day and report the error per stock and horizon step."""
    forecasts = serving.backtest(
        read_ready_stocks(InputTables(spark, data_dir), SequenceExtent.HELD_OUT), n_days
    )
    return forecasts.groupBy("ticker", "step").agg(
        F.count("*").alias("n"), rmse().alias("rmse"), mae().alias("mae")
    )


def forecast_outcomes(
    spark: SparkSession, data_dir: Folders, n_days: int = MAX_HORIZON
) -> DataFrame:
    """Compare forecasts made from the stored history with the actual closes in newer downloaded files.

    Unlike the validation data, these closes are out of sample for both the model and its scaler. ``error`` is actual
    minus predicted, and ``last_close_error`` is the error of a no-change baseline.
    """
    tables = InputTables(spark, data_dir)
    forecasts = serving.explode_forecast(
        serving.with_forecast(read_ready_stocks(tables, SequenceExtent.LAST), n_days)
    )
    file_bars = deduplicate_file_bars(
        select_valid_bars(parse_lines(tables["bar_files"]))
    ).where(F.isnotnull("close_px"))
    actuals = file_bars.selectExpr(
        "ticker", "bar_date AS forecast_date", "close_px AS actual"
    )
    return forecasts.join(actuals, ["ticker", "forecast_date"]).selectExpr(
        "ticker",
        "step",
        "forecast_date",
        "predicted",
        "actual",
        "actual - predicted AS error",
        "actual - last_close AS last_close_error",
    )


def scaler_drift(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report drift in the scaler's price bounds between training and serving, to identify stocks to retrain.

    The training bounds are recomputed from the bars dated before the served search's start date.
    """
    tables = InputTables(spark, data_dir)
    served_searches = runlog.get_best_searches(tables).where("status = 'ok'")
    training_runs = materialize(
        served_searches.select(
            "ticker", "run_id", to_utc_date("start_ts").alias("trained_on")
        )
    )
    bars = repartition_by_ticker(
        read_bars(tables).join(training_runs.drop("run_id"), "ticker"),
        sized_like=tables["daily_bars"],
    )
    is_new_bar = F.col("bar_date") >= F.col("trained_on")
    training_bounds = (
        build_features(bars.where(~is_new_bar))
        .groupBy("ticker")
        .agg(
            F.min("close_px").alias("trained_lo"), F.max("close_px").alias("trained_hi")
        )
    )
    is_out_of_bounds = is_new_bar & ~F.col("close_px").between(
        F.col("trained_lo"), F.col("trained_hi")
    )
    drift = (
        build_features(bars)
        .join(training_bounds, "ticker", "left")
        .groupBy("ticker", "trained_lo", "trained_hi")
        .agg(
            F.min("close_px").alias("serving_lo"),
            F.max("close_px").alias("serving_hi"),
            F.count_if(is_new_bar).alias("n_new"),
            F.when(F.isnotnull("trained_lo"), F.count_if(is_out_of_bounds)).alias(
                "n_outside"
            ),
        )
    )
    return training_runs.join(drift, "ticker")
