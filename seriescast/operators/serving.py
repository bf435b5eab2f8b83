"""Batch inference with saved networks on prepared series.

A stock's network and its series are one row each, combined with a shuffle join on ticker. Both sides grow with the
number of stocks, so neither is collected or broadcast, and each is sent to Python once per job.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.execution import materialize
from seriescast.functions.calendar import add_business_days
from seriescast.functions.numbers import is_finite
from seriescast.operators import lstm
from seriescast.operators.features import build_features, to_price
from seriescast.operators.kernels import FLOATS, row_udf
from seriescast.operators.runlog import get_best_searches
from seriescast.operators.sequences import (
    SequenceExtent,
    slice_last_rows,
    explode_predictions,
    prepare_sequences,
    to_series,
    with_missing_data_reason,
)
from seriescast.operators.skew import join_on_nullable_key
from seriescast.settings import (
    FEATURES,
    LOOKBACK,
    MAX_HORIZON,
    SEARCH_PERIOD,
    LOW_RELIABILITY_HORIZON,
)
from seriescast.sources.inputs import InputTables

NETWORK_COLUMNS = ("weights", "hidden_size", "num_layers")


def validate_horizon(n_days: int) -> None:
    """Raise ``ValueError`` unless the forecast horizon is an integer in the supported range."""
    if not isinstance(n_days, int) or not 1 <= n_days <= MAX_HORIZON:
        raise ValueError(
            f"The horizon must be a whole number of 1 to {MAX_HORIZON} business days, not {n_days!r}."
        )


def forecast_reliability(horizon_col: str) -> Column:
    """Return 'low' for horizons of at least ``LOW_RELIABILITY_HORIZON``, 'ok' for shorter ones, and null for null."""
    return F.when(F.col(horizon_col) >= LOW_RELIABILITY_HORIZON, "low").when(
        F.isnotnull(horizon_col), "ok"
    )


def is_valid_network() -> Column:
    """Check that a saved network has the expected input size and weight count, and that all weights are finite."""
    hidden = F.col("hidden_size").cast("double")
    layers = F.col("num_layers").cast("double")
    n_features = len(FEATURES)
    n_weights = (
        4 * hidden * (n_features + hidden + 2)
        + (layers - 1) * 4 * hidden * (2 * hidden + 2)
        + hidden
        + 1
    )
    has_valid_shape = (
        (F.col("input_size") == n_features)
        & (hidden >= 1)
        & (layers >= 1)
        & (F.size("weights") == n_weights)
    )
    return (has_valid_shape & F.forall("weights", is_finite)).eqNullSafe(True)


def get_serving_networks(tables: InputTables) -> DataFrame:
    """Return every listed stock with the network from its best search. ``weights`` is null unless ``status`` is 'ok'.

    The best searches are selected first to avoid validating the weights of the others. Trial weights are not read.
    """
    best_df = materialize(
        get_best_searches(tables).select(
            "ticker", "stock_name", "status", "run_id", "best_val_loss"
        )
    )
    models_df = tables.where(
        "saved_models", F.col("artifact_path") == "best_model"
    ).join(best_df, "run_id", "left_semi")
    validated_df = models_df.withColumn(
        "weights", F.when(is_valid_network(), F.col("weights"))
    ).select("run_id", *NETWORK_COLUMNS)
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.isnull("hidden_size"), "no_model")
        .when(F.isnull("weights"), "bad_model")
        .otherwise("ok")
    )
    joined_df = join_on_nullable_key(best_df, validated_df, "run_id")
    return joined_df.select(
        "ticker",
        "stock_name",
        status.alias("status"),
        "run_id",
        "best_val_loss",
        *NETWORK_COLUMNS,
    )


def build_stock_series(
    bars_df: DataFrame,
    extent: SequenceExtent = SequenceExtent.ALL,
    period: str = SEARCH_PERIOD,
) -> DataFrame:
    """Build the series of every ticker that has a sequence, with scaling bounds fitted on the whole period."""
    return to_series(prepare_sequences(build_features(bars_df, period)), extent)


def get_ready_stocks(networks_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Return the stocks that can be served, each with its network and series."""
    return networks_df.where("status = 'ok'").join(series_df.hint("merge"), "ticker")


def build_serving_state(
    networks_df: DataFrame, series_df: DataFrame, downloads_df: DataFrame
) -> DataFrame:
    """Left join each stock in ``networks_df`` to its series. ``status`` is 'ready' or the first failure reason."""
    state_df = with_missing_data_reason(
        networks_df, downloads_df, series_df.hint("merge")
    )
    status = F.coalesce(
        F.nullif(F.col("status"), F.lit("ok")), "shortfall", F.lit("ready")
    )
    return state_df.withColumn("status", status).drop("shortfall")


def get_unservable_stocks(state_df: DataFrame) -> DataFrame:
    """Return the stocks that cannot be served, with the reason."""
    return state_df.where("status != 'ready'").selectExpr(
        "ticker", "run_id", "status AS reason"
    )


def _network(weights: np.ndarray, hidden_size: int, num_layers: int) -> lstm.Network:
    return lstm.Network(len(FEATURES), hidden_size, num_layers).load(weights)


def _to_feature_matrix(inputs: np.ndarray) -> np.ndarray:
    return inputs.reshape(-1, len(FEATURES))


@row_udf(FLOATS)
def _predict(
    weights: np.ndarray, hidden_size: int, num_layers: int, inputs: np.ndarray
) -> np.ndarray:
    return lstm.predict(
        _network(weights, hidden_size, num_layers),
        lstm.sliding_windows(_to_feature_matrix(inputs), LOOKBACK),
    )


@row_udf(FLOATS)
def _forecast(
    weights: np.ndarray,
    hidden_size: int,
    num_layers: int,
    window: np.ndarray,
    steps: int,
) -> np.ndarray:
    return lstm.forecast(
        _network(weights, hidden_size, num_layers), _to_feature_matrix(window), steps
    )


@row_udf(pa.list_(FLOATS))
def _backtest(
    weights: np.ndarray,
    hidden_size: int,
    num_layers: int,
    inputs: np.ndarray,
    steps: int,
) -> list:
    return lstm.backtest(
        _network(weights, hidden_size, num_layers),
        lstm.sliding_windows(_to_feature_matrix(inputs), LOOKBACK),
        steps,
    )


@row_udf(pa.list_(FLOATS))
def _predict_neutralised(
    weights: np.ndarray,
    hidden_size: int,
    num_layers: int,
    inputs: np.ndarray,
    neutrals: np.ndarray,
) -> list:
    """Predict on the original inputs, then once per feature with that feature replaced by its neutral value."""
    network = _network(weights, hidden_size, num_layers)
    matrix = _to_feature_matrix(inputs)
    ablated = [
        np.where(mask, neutrals.astype(np.float32), matrix)
        for mask in np.eye(len(neutrals), dtype=bool)
    ]
    return [
        lstm.predict(network, lstm.sliding_windows(variant, LOOKBACK))
        for variant in (matrix, *ablated)
    ]


def probe_output() -> Column:
    """Return the network's output for a window with every scaled feature set to 0.5, or null if it has no weights."""
    window = F.array_repeat(F.lit(0.5).cast("float"), LOOKBACK * len(FEATURES))
    return _forecast(*NETWORK_COLUMNS, window, F.lit(1))[0].cast("double")


def score(ready_df: DataFrame) -> DataFrame:
    """Return the actual and predicted price for every sequence in each stock's series."""
    return explode_predictions(
        ready_df.withColumn("outputs", _predict(*NETWORK_COLUMNS, "inputs")).drop(
            "weights"
        )
    )


def score_feature_ablation(ready_df: DataFrame) -> DataFrame:
    """Score each holdout sequence once per ablated ``feature``. Requires each stock's full series.

    ``unchanged`` is the baseline prediction. ``predicted`` is the prediction with the feature fixed at ``neutral``, its
    scaled mean over the rows before the first holdout target.
    """
    n_train_rows = F.col("n_train").cast("int") + LOOKBACK

    def feature_mean(feature_idx: int) -> Column:
        indices = F.sequence(
            F.lit(feature_idx), n_train_rows * len(FEATURES) - 1, F.lit(len(FEATURES))
        )
        return (
            F.aggregate(
                indices, F.lit(0.0), lambda acc, idx: acc + F.col("inputs")[idx]
            )
            / n_train_rows
        )

    n_val = F.col("n_val").cast("int")
    variants = F.col("variants")
    per_feature = F.arrays_zip(
        F.lit(list(FEATURES)).alias("feature"),
        F.col("neutrals").alias("neutral"),
        F.slice(variants, 2, len(FEATURES)).alias("outputs"),
    )
    points = F.arrays_zip(
        slice_last_rows("actuals", n_val).alias("actual"),
        variants[0].alias("unchanged"),
        F.col("outputs").alias("predicted"),
    )
    return (
        ready_df.withColumn(
            "neutrals", F.array(*map(feature_mean, range(len(FEATURES))))
        )
        .withColumn(
            "variants",
            _predict_neutralised(
                *NETWORK_COLUMNS,
                slice_last_rows("inputs", n_val + LOOKBACK),
                "neutrals",
            ),
        )
        .select("*", F.inline(per_feature))
        .select(
            "ticker", "feature", "neutral", "target_lo", "target_hi", F.inline(points)
        )
        .withColumns(
            {name: to_price(F.col(name)) for name in ("unchanged", "predicted")}
        )
    )


def with_validation_predictions(stocks_df: DataFrame) -> DataFrame:
    """Add ``val_dates``, ``val_actuals`` and ``val_predictions``. Requires series with the ``HELD_OUT`` extent."""
    n_val = F.col("n_val").cast("int")
    validation_cols = {
        "val_dates": slice_last_rows("dates", n_val),
        "val_actuals": slice_last_rows("actuals", n_val),
        "val_predictions": F.transform("val_predictions", to_price),
    }
    return stocks_df.withColumn(
        "val_predictions", _predict(*NETWORK_COLUMNS, "inputs")
    ).withColumns(validation_cols)


def with_forecast(
    stocks_df: DataFrame, n_days: int, from_latest_row: bool = False
) -> DataFrame:
    """Add ``forecast``, the predicted prices for the next ``n_days`` business days; null for stocks that are not ready.

    By default the forecast starts from the input of the last sequence, which ends one row before the latest, so its
    first value repeats the last validation prediction. ``from_latest_row`` shifts the window to include the latest row.
    """
    validate_horizon(n_days)
    window = slice_last_rows("inputs", LOOKBACK, skip=0 if from_latest_row else 1)
    scaled_forecast_df = stocks_df.withColumn(
        "forecast", _forecast(*NETWORK_COLUMNS, window, F.lit(n_days))
    )
    return scaled_forecast_df.withColumn("forecast", F.transform("forecast", to_price))


def forecast_dates() -> Column:
    """Return the business day for each element of ``forecast``."""
    return F.transform("forecast", lambda _, i: add_business_days("last_date", i + 1))


def explode_forecast(forecasts_df: DataFrame) -> DataFrame:
    """Explode ``forecast`` into one row per step, dated in business days after ``last_date``."""
    exploded_df = forecasts_df.select(
        "*", F.posexplode("forecast").alias("step", "predicted")
    ).drop("forecast")
    step = F.col("step") + 1
    return exploded_df.withColumns(
        {"step": step, "forecast_date": add_business_days("last_date", step)}
    )


def backtest(ready_df: DataFrame, n_days: int) -> DataFrame:
    """Forecast from every sequence and return the actual and predicted price per step, up to the end of the series."""
    validate_horizon(n_days)
    points = F.arrays_zip(
        slice_last_rows("actuals", F.size("outputs")).alias("actual"),
        F.col("outputs").alias("output"),
    )
    return (
        ready_df.withColumn(
            "by_step", _backtest(*NETWORK_COLUMNS, "inputs", F.lit(n_days))
        )
        .select("*", F.posexplode("by_step").alias("ahead", "outputs"))
        .select("ticker", "ahead", "target_lo", "target_hi", F.inline(points))
        .select(
            "ticker",
            (F.col("ahead") + 1).alias("step"),
            "actual",
            to_price(F.col("output")).alias("predicted"),
        )
    )
