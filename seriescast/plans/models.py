"""Jobs that validate, export and preload each stock's best saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.functions.naming import model_name
from seriescast.operators import runlog, serving
from seriescast.operators.sequences import SequenceExtent
from seriescast.plans.readers import read_serving_state
from seriescast.settings import FEATURES, HYPERPARAM_NAMES
from seriescast.sources.inputs import Folders, InputTables
from seriescast.sources.tables import Workspace


def best_model_check(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Load each listed stock's best model, look up its hyperparameters and metrics, and smoke-test it on one input.

    The model comes from the best search, while the hyperparameters come from the latest search. Writes
    ``model_checks``, which also includes the hyperparameters and metrics; ``status`` gives the reason for a failure.
    """
    tables = InputTables(spark, data_dir)
    hyperparams = runlog.get_latest_settings(tables).select(
        "ticker",
        F.col("status").alias("params_status"),
        F.col("run_id").alias("params_run_id"),
        F.struct(*HYPERPARAM_NAMES).alias("settings"),
        F.struct(*runlog.REFIT_METRICS).alias("metrics"),
    )
    checks = (
        serving.get_serving_networks(tables)
        .withColumnRenamed("run_id", "model_run_id")
        .join(hyperparams, "ticker")
        .withColumn("status", F.expr("if(status = 'ok', params_status, status)"))
        .withColumn("weights", F.when(F.col("status") == "ok", F.col("weights")))
        .withColumn("probe_output", serving.probe_output())
        .drop("params_status", "weights")
    )
    published = Workspace(spark, out_dir).publish(model_checks=checks)
    return published.select(
        "ticker",
        "status",
        "model_run_id",
        "best_val_loss",
        "params_run_id",
        "probe_output",
    )


def export_best_models(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Export each listed stock's best model, if valid, under a filename-safe name for deployment.

    Writes ``exported_models`` with one row per ticker, so stocks with colliding model names are flagged and retained.
    """
    valid_models = serving.get_serving_networks(InputTables(spark, data_dir)).where(
        "status = 'ok'"
    )
    models = valid_models.withColumn("model_name", model_name()).select(
        "ticker",
        "run_id",
        "model_name",
        (F.count("*").over(Window.partitionBy("model_name")) > 1).alias("name_clash"),
        F.lit(len(FEATURES)).alias("input_size"),
        *serving.NETWORK_COLUMNS,
        F.size("weights").alias("n_weights"),
    )
    return (
        Workspace(spark, out_dir)
        .publish(exported_models=models)
        .drop("input_size", "weights")
    )


def preload_serving_state(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Preload each listed stock's model and preprocessed data at startup, and report which stocks can be served.

    Writes ``serving_state`` with each stock's status, model, price bounds and validation inputs. The request stream can
    be initialized from that table.
    """
    state = read_serving_state(
        InputTables(spark, data_dir, prefix), SequenceExtent.HELD_OUT
    )
    published = Workspace(spark, out_dir).publish(serving_state=state)
    return published.select(
        "ticker",
        "status",
        "run_id",
        F.zeroifnull("n_val").alias("n_val"),
        "last_date",
        "last_close",
    )
