"""Lookback sequences and their chronological split.

Consecutive sequences overlap in all rows but one, so materializing them multiplies the data size by the lookback.
Models receive a *series* instead: one row per stock that stores each scaled row once, from which a task creates
sliding windows as views. Its size is bounded by the period, at about 100 kB for five years and 400 kB for twenty.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.operators.bars import ticker_date_window, full_history_window
from seriescast.operators.features import (
    to_price,
    with_scaling_bounds,
    with_scaled_features,
)
from seriescast.settings import FEATURES, LOOKBACK, TRAIN_PERCENT

SERIES_ARRAY_COLUMNS = ("dates", "actuals", "labels", "inputs")


class SequenceExtent(Enum):
    """A subset of a stock's sequences. Each value is a SQL predicate that selects their input and target rows."""

    ALL = "true"
    TRAINING = "seq_idx < n_train"
    HELD_OUT = f"seq_idx >= n_train - {LOOKBACK}"
    LAST = f"seq_idx >= n_total - 1 - {LOOKBACK}"


def split_name(holdout_split: str = "val") -> Column:
    """Return 'train' for a stock's first ``n_train`` sequences and ``holdout_split`` for the rest."""
    return F.when(F.col("seq_idx") < F.col("n_train"), "train").otherwise(holdout_split)


def with_sequences(
    features_df: DataFrame,
    holdout_split: str = "val",
    lookback: int = LOOKBACK,
    train_percent: int = TRAIN_PERCENT,
) -> DataFrame:
    """Add metadata for the sequence that each feature row is the target of, and sequence counts per ticker.

    ``seq_idx`` is negative on a ticker's first rows, which only serve as input. ``previous`` is the close of the last
    input row. Tickers without a sequence are dropped.
    """
    if lookback < 1 or not 0 <= train_percent < 100:
        raise ValueError(
            "A sequence needs at least one input row, and some sequences must be held out."
        )
    date_window = ticker_date_window()
    numbered_df = features_df.withColumns(
        {
            "row_no": F.row_number().over(date_window) - 1,
            "n_total": F.count("*").over(full_history_window()) - lookback,
            "window_start": F.lag("bar_date", lookback).over(date_window),
            "window_end": F.lag("bar_date").over(date_window),
            "previous": F.lag("close_px").over(date_window),
        }
    )
    return (
        numbered_df.where("n_total > 0")
        .withColumns(
            {
                "seq_idx": F.col("row_no") - lookback,
                "n_train": F.expr(f"n_total * {train_percent} div 100"),
            }
        )
        .withColumn("split", split_name(holdout_split))
    )


def prepare_sequences(
    features_df: DataFrame,
    holdout_split: str = "val",
    lookback: int = LOOKBACK,
    train_percent: int = TRAIN_PERCENT,
) -> DataFrame:
    """Add scaling bounds, sequence metadata and scaled values to feature rows."""
    return with_scaled_features(
        with_sequences(
            with_scaling_bounds(features_df), holdout_split, lookback, train_percent
        )
    )


def select_targets(prepared_df: DataFrame) -> DataFrame:
    """Return the target row of each sequence."""
    return prepared_df.where("seq_idx >= 0")


def build_input_windows(prepared_df: DataFrame, extent: SequenceExtent) -> DataFrame:
    """Return one row per sequence with its input ``x`` as an array of scaled rows, oldest first."""
    input_window = F.collect_list(F.array(*FEATURES.values())).over(
        ticker_date_window().rowsBetween(-LOOKBACK, -1)
    )
    return (
        prepared_df.where(extent.value)
        .withColumn("x", input_window)
        .where(F.size("x") == LOOKBACK)
    )


def to_series(
    prepared_df: DataFrame,
    extent: SequenceExtent = SequenceExtent.ALL,
    per: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the extent into one row per stock, with date-ordered arrays.

    The arrays are ``dates``, ``actuals``, ``labels`` and the flattened ``inputs``.
    """
    row_struct = F.struct(
        "bar_date", "target", "y", F.array(*FEATURES.values()).alias("x")
    )
    constant_cols = [
        F.first(name).alias(name)
        for name in ("n_train", "n_total", "target_lo", "target_hi")
    ]
    return (
        prepared_df.where(extent.value)
        .groupBy("ticker", *per)
        .agg(F.sort_array(F.collect_list(row_struct)).alias("rows"), *constant_cols)
        .selectExpr(
            "ticker",
            *per,
            "n_train",
            "n_total - n_train AS n_val",
            "target_lo",
            "target_hi",
            "element_at(rows, -1).bar_date AS last_date",
            "element_at(rows, -1).target AS last_close",
            "rows.bar_date AS dates",
            "rows.target AS actuals",
            "rows.y AS labels",
            "flatten(rows.x) AS inputs",
        )
    )


def build_fold_series(features_df: DataFrame, n_folds: int) -> DataFrame:
    """Build one series per stock and walk-forward ``fold`` from feature rows.

    The second half of a stock's sequences is divided into consecutive holdout ranges, one per fold. Each fold trains on
    all sequences before its range and fits its scaler on their rows only. Folds without training or holdout sequences
    are dropped. Rows stay in their ticker's partition, so this adds no shuffle.
    """
    if n_folds < 1:
        raise ValueError("Walking forward takes at least one fold.")
    start, end = (
        F.expr(f"({n_folds} + {fold}) * n_total div {2 * n_folds}")
        for fold in ("fold - 1", "fold")
    )
    folds_df = (
        with_sequences(features_df)
        .withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(n_folds))))
        .withColumns({"n_train": start, "n_total": end})
        .where("n_train > 0 AND n_total > n_train AND seq_idx < n_total")
    )
    with_bounds_df = with_scaling_bounds(
        folds_df, fitted_on=F.expr(SequenceExtent.TRAINING.value), per=["fold"]
    )
    return to_series(with_scaled_features(with_bounds_df), per=["fold"])


def slice_last_rows(array_col: str, n_rows: Column | int, skip: int = 0) -> Column:
    """Slice the last ``n_rows`` rows from a series array column, ending ``skip`` rows before its end."""
    row_width = len(FEATURES) if array_col == "inputs" else 1
    return F.slice(array_col, -row_width * (n_rows + skip), row_width * n_rows)


def explode_predictions(series_df: DataFrame, holdout_split: str = "val") -> DataFrame:
    """Explode ``outputs``, a model's scaled outputs for the last sequences of a series, into one row per prediction."""
    n_outputs = F.size("outputs")
    points = F.arrays_zip(
        slice_last_rows("dates", n_outputs).alias("bar_date"),
        slice_last_rows("actuals", n_outputs).alias("actual"),
        slice_last_rows("actuals", n_outputs, skip=1).alias("previous"),
        slice_last_rows("labels", n_outputs).alias("y"),
        F.col("outputs").alias("output"),
    )
    return (
        series_df.withColumn("_first", F.col("n_train") + F.col("n_val") - n_outputs)
        .select("*", F.posexplode(points).alias("_offset", "_point"))
        .selectExpr("*", "_point.*", "int(_first + _offset) AS seq_idx")
        .withColumns(
            {"split": split_name(holdout_split), "predicted": to_price(F.col("output"))}
        )
        .drop("_first", "_offset", "_point", "outputs", *SERIES_ARRAY_COLUMNS)
    )


def with_missing_data_reason(
    stocks_df: DataFrame, downloads_df: DataFrame, usable_df: DataFrame
) -> DataFrame:
    """Left join stocks to ``usable_df``, which has at most one row per ticker.

    For unmatched stocks, ``shortfall`` is 'no_data' or 'too_short'.
    """
    downloaded_tickers_df = downloads_df.groupBy("ticker").agg(
        F.lit(True).alias("_downloaded")
    )
    missing_reason = F.when(F.isnull("_downloaded"), "no_data").when(
        F.isnull("_usable"), "too_short"
    )
    return (
        stocks_df.join(downloaded_tickers_df, "ticker", "left")
        .join(usable_df.withColumn("_usable", F.lit(True)), "ticker", "left")
        .withColumn("shortfall", missing_reason)
        .drop("_downloaded", "_usable")
    )
