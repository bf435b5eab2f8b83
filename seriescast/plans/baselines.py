"""Baseline models that every network should outperform, and that also cover stocks without a network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriescast.execution import cached
from seriescast.functions.errors import error_measures
from seriescast.operators.linear import (
    fit_linear_models,
    fit_ridge,
    with_linear_forecast,
)
from seriescast.operators.sequences import explode_predictions
from seriescast.operators.serving import (
    validate_horizon,
    explode_forecast,
    build_stock_series,
)
from seriescast.plans.readers import read_listed_histories, read_sequences
from seriescast.settings import MAX_HORIZON
from seriescast.sources.inputs import Folders, InputTables
from seriescast.sources.tables import Workspace


def last_close_baseline(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute error metrics per stock and split for a naive forecast that predicts the previous close."""
    return (
        read_sequences(InputTables(spark, data_dir))
        .withColumnsRenamed({"close_px": "actual", "previous": "predicted"})
        .groupBy("ticker", "split")
        .agg(*error_measures())
        .drop("sign_accuracy")
    )


def ar1_fit(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Fit and validate an AR(1) model per stock, regressing each close on the previous one.

    Writes ``line_models``.
    """
    models_df = fit_linear_models(read_sequences(InputTables(spark, data_dir)))
    return (
        Workspace(spark, out_dir)
        .publish(line_models=models_df)
        .drop("last_date", "last_input")
    )


def ar1_forecast(
    spark: SparkSession, data_dir: Folders, n_days: int = MAX_HORIZON
) -> DataFrame:
    """Forecast with each stock's AR(1) model, including stocks without a usable network."""
    validate_horizon(n_days)
    models_df = fit_linear_models(read_sequences(InputTables(spark, data_dir)))
    return explode_forecast(with_linear_forecast(models_df, n_days)).select(
        "ticker", "step", "forecast_date", "predicted"
    )


def ridge_on_sequences(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression per stock on the full 60 x 9 input window, and predict its validation prices.

    Writes ``ridge_predictions``, and the weights and intercepts to ``ridge_models``.
    """
    with cached(
        fit_ridge(
            build_stock_series(read_listed_histories(InputTables(spark, data_dir))),
            penalty,
        )
    ) as models_df:
        return Workspace(spark, out_dir).publish(
            ridge_predictions=explode_predictions(models_df).select(
                "ticker", "bar_date", "actual", "predicted"
            ),
            ridge_models=models_df.select(
                "ticker", "weights", "intercept", "target_lo", "target_hi"
            ),
        )
