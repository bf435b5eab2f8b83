"""Per-ticker linear models, used as baselines for the neural networks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.functions.errors import mae, rmse
from seriescast.operators.bars import full_history_window
from seriescast.operators.kernels import DOUBLES, row_udf
from seriescast.settings import FEATURES, LOOKBACK


def fit_linear_models(sequences: DataFrame) -> DataFrame:
    """Fit a least-squares regression of the next close on the previous close, using each ticker's training sequences.

    Each row also holds the model's error metrics and the starting point for a forecast. Constant series are excluded.
    """
    is_train = F.col("split") == "train"
    x = F.when(is_train, F.col("previous"))
    window = full_history_window()
    predicted = F.col("predicted")
    fitted_df = sequences.withColumns(
        {
            "varies": F.min(x).over(window) < F.max(x).over(window),
            "slope": F.regr_slope("close_px", x).over(window),
            "intercept": F.regr_intercept("close_px", x).over(window),
        }
    )
    return (
        fitted_df.where("varies")
        .withColumns(
            {
                "actual": F.col("close_px"),
                "predicted": F.expr("intercept + slope * previous"),
            }
        )
        .groupBy("ticker")
        .agg(
            F.count_if(is_train).alias("n_train"),
            F.count_if(~is_train).alias("n_val"),
            F.max("slope").alias("slope"),
            F.max("intercept").alias("intercept"),
            rmse(F.when(is_train, predicted)).alias("train_rmse"),
            rmse(F.when(~is_train, predicted)).alias("val_rmse"),
            mae(F.when(~is_train, predicted)).alias("val_mae"),
            F.max("bar_date").alias("last_date"),
            F.max_by("previous", "bar_date").alias("last_input"),
        )
    )


def with_linear_forecast(models_df: DataFrame, n_days: int) -> DataFrame:
    """Add ``forecast`` by applying each model recursively, starting from the last input as the neural networks do."""
    step_forecast_sql = "aggregate(sequence(1, step), last_input, (price, _) -> intercept + slope * price)"
    return models_df.withColumn(
        "forecast",
        F.expr(f"transform(sequence(1, {n_days}), step -> {step_forecast_sql})"),
    )


@row_udf(
    pa.struct([("weights", DOUBLES), ("intercept", pa.float64()), ("outputs", DOUBLES)])
)
def _ridge(
    inputs: np.ndarray, labels: np.ndarray, n_train: int, penalty: float
) -> dict:
    """Solve one ticker's ridge normal equations in dual or primal form, whichever gives the smaller system."""
    n_features = len(FEATURES)
    x = sliding_window_view(
        inputs[:-n_features].astype(np.float64), LOOKBACK * n_features
    )[::n_features]
    y = labels[LOOKBACK : LOOKBACK + n_train].astype(np.float64)
    x_mean = x[:n_train].mean(axis=0)
    x_centred = x[:n_train] - x_mean
    y_centred = y - y.mean()
    if n_train < x_centred.shape[1]:
        weights = x_centred.T @ np.linalg.solve(
            x_centred @ x_centred.T + penalty * np.eye(n_train), y_centred
        )
    else:
        weights = np.linalg.solve(
            x_centred.T @ x_centred + penalty * np.eye(x_centred.shape[1]),
            x_centred.T @ y_centred,
        )
    intercept = y.mean() - x_mean @ weights
    return {
        "weights": weights,
        "intercept": intercept,
        "outputs": x[n_train:] @ weights + intercept,
    }


def fit_ridge(series: DataFrame, penalty: float) -> DataFrame:
    """Fit a ridge regression per series on the full lookback window and add predictions for the held-out sequences."""
    if penalty <= 0:
        raise ValueError("The penalty must be positive.")
    trainable_df = series.where("n_train > 0")
    fitted_df = trainable_df.withColumn(
        "fit", _ridge("inputs", "labels", "n_train", F.lit(float(penalty)))
    )
    return fitted_df.select("*", "fit.*").drop("fit", "inputs")
