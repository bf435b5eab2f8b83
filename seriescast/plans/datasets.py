"""Jobs that prepare features, scalers, sequences and batches for training and serving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriescast.execution import cached, union_all
from seriescast.functions import draws
from seriescast.functions.numbers import all_not_null
from seriescast.operators.bars import (
    BAR_KEY,
    adjust,
    full_history_window,
    with_newest_date,
    is_in_last_period,
)
from seriescast.operators.features import (
    build_adjusted_features,
    build_bounds_table,
    build_features,
    min_max_scale,
    to_price,
    with_scaling_bounds,
    with_features,
    with_scaled_features,
)
from seriescast.operators.profile import aggregate_per_column
from seriescast.operators.sequences import (
    SequenceExtent,
    prepare_sequences,
    build_input_windows,
    select_targets,
    with_sequences,
    with_missing_data_reason,
)
from seriescast.plans.readers import (
    read_histories,
    read_listed_histories,
    read_sequences,
)
from seriescast.settings import (
    ADJUSTED_PERIOD,
    BATCH_SIZE,
    OHLCV_COLUMNS,
    EPOCHS,
    FEATURES,
    LOOKBACK,
    MIN_ADJUSTED_BARS,
    SEARCH_PERIOD,
    SEED,
    TRAIN_PERCENT,
)
from seriescast.sources.inputs import Folders, InputTables
from seriescast.sources.tables import Workspace

SEQUENCE_COLUMNS = (
    "ticker",
    "seq_idx",
    "bar_date",
    "window_start",
    "window_end",
    "split",
)

# Scaled values within this tolerance of [0, 1] count as in range.
RANGE_TOLERANCE = 1e-9


def feature_rows(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    period: str = SEARCH_PERIOD,
) -> DataFrame:
    """Compute the nine model features over each ticker's most recent period, dropping incomplete rows.

    Writes ``features``.
    """
    features_df = build_features(read_histories(InputTables(spark, data_dir)), period)
    return Workspace(spark, out_dir).publish(
        features=features_df.select(*BAR_KEY, *FEATURES)
    )


def adjusted_feature_rows(
    spark: SparkSession, data_dir: Folders, period: str = ADJUSTED_PERIOD
) -> DataFrame:
    """Compute the features and the next close from adjusted prices, for training with fixed hyperparameters."""
    return build_adjusted_features(
        read_histories(InputTables(spark, data_dir)), period
    ).select(*BAR_KEY, *FEATURES, "target")


def history_status(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report which listed stocks have enough history for hyperparameter search and fixed-hyperparameter training."""
    tables = InputTables(spark, data_dir)
    n_adjusted_bars = F.count_if(
        is_in_last_period(ADJUSTED_PERIOD) & all_not_null(OHLCV_COLUMNS)
    ).over(full_history_window())
    search_bars_df = (
        with_newest_date(read_listed_histories(tables))
        .withColumn("traded_close", F.col("close_px"))
        .transform(adjust)
        .withColumns(
            {"n_adjusted_bars": n_adjusted_bars, "close_px": F.col("traded_close")}
        )
        .where(is_in_last_period(SEARCH_PERIOD))
    )
    counts_df = (
        with_features(search_bars_df, SEARCH_PERIOD)
        .groupBy("ticker", "n_adjusted_bars")
        .agg(
            F.count("*").alias("n_bars"),
            F.count_if(all_not_null(FEATURES)).alias("n_feature_rows"),
        )
    )
    status = F.when(F.col("n_bars") == 0, "no_data").when(
        F.col("n_feature_rows") <= LOOKBACK, "too_short"
    )
    adjusted_status = F.when(F.col("n_adjusted_bars") < MIN_ADJUSTED_BARS, "too_short")
    stocks_df = tables["stocks"].join(counts_df, "ticker", "left").fillna(0)
    return stocks_df.select(
        "ticker",
        "n_bars",
        "n_feature_rows",
        status.otherwise("ok").alias("status"),
        "n_adjusted_bars",
        adjusted_status.otherwise("ok").alias("adjusted_status"),
    )


def scaler_bounds(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Fit min-max bounds per ticker and feature, used to scale inputs and inverse-transform outputs.

    Writes ``bounds``.
    """
    return Workspace(spark, out_dir).publish(
        bounds=build_bounds_table(
            build_features(read_histories(InputTables(spark, data_dir)))
        )
    )


def scaled_features(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Min-max scale the features to [0, 1] per ticker, in single precision, and inverse-transform the scaled close."""
    scaled_df = with_scaled_features(
        with_scaling_bounds(
            build_features(read_histories(InputTables(spark, data_dir)))
        )
    )
    return scaled_df.select(
        *BAR_KEY, *FEATURES.values(), to_price(F.col("s_close")).alias("restored_close")
    )


def train_only_scaling(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Fit the scalers on training rows only, and report how far validation rows fall outside the fitted range."""
    sequences_df = with_sequences(
        build_features(read_listed_histories(InputTables(spark, data_dir)))
    ).where("n_train > 0")
    validation_df = with_scaling_bounds(
        sequences_df, fitted_on=F.col("split") == "train"
    ).where("split = 'val'")

    def build_range_aggs(feature: str) -> dict[str, Column]:
        scaled_value = min_max_scale(feature)
        return {
            "lo": F.min(f"{feature}_lo"),
            "hi": F.max(f"{feature}_hi"),
            "val_min": F.min(scaled_value),
            "val_max": F.max(scaled_value),
            "n_outside": F.count_if(
                ~scaled_value.between(-RANGE_TOLERANCE, 1 + RANGE_TOLERANCE)
            ),
        }

    return aggregate_per_column(
        validation_df, ["ticker"], list(FEATURES), build_range_aggs, named_in="feature"
    )


def _write_dataset(
    tables: InputTables,
    out: Workspace,
    prepared_df: DataFrame,
    label: str,
    holdout_split: str,
) -> DataFrame:
    """Write the tables of a prepared dataset and return its sequences. ``label`` names the unscaled label column."""
    with cached(
        prepared_df.select(
            *SEQUENCE_COLUMNS, *FEATURES, *FEATURES.values(), "row_no", "target", "y"
        )
    ) as cached_df:
        split_aggs = [
            F.count_if(F.col("split") == split).alias(f"n_{split}")
            for split in ("train", holdout_split)
        ]
        counts_df = (
            select_targets(cached_df)
            .groupBy("ticker")
            .agg(F.count("*").alias("n_total"), *split_aggs)
        )
        stocks_df = with_missing_data_reason(
            tables["stocks"], tables["daily_bars"], counts_df
        )
        return out.publish(
            sequences=select_targets(cached_df).select(*SEQUENCE_COLUMNS, label, "y"),
            scaled_rows=cached_df.select(
                "ticker", "row_no", "bar_date", *FEATURES.values()
            ),
            bounds=build_bounds_table(cached_df, (*FEATURES, "target")),
            sequence_counts=counts_df,
            rejected_stocks=stocks_df.where(F.isnotnull("shortfall")).selectExpr(
                "ticker", "shortfall AS reason"
            ),
        )


def prepare_training_dataset(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    period: str = SEARCH_PERIOD,
    lookback: int = LOOKBACK,
    train_percent: int = TRAIN_PERCENT,
) -> DataFrame:
    """Transform raw downloads into scaled lookback sequences labelled with the next close, split chronologically.

    Writes ``sequences``, ``scaled_rows`` (sequence ``i`` reads ``lookback`` rows starting at ``row_no`` ``i``),
    ``bounds``, ``sequence_counts`` and ``rejected_stocks``.
    """
    tables = InputTables(spark, data_dir)
    prepared_df = prepare_sequences(
        build_features(read_listed_histories(tables), period),
        "val",
        lookback,
        train_percent,
    )
    return _write_dataset(
        tables, Workspace(spark, out_dir), prepared_df, "close_px", "val"
    )


def prepare_adjusted_dataset(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    period: str = ADJUSTED_PERIOD,
    lookback: int = LOOKBACK,
    train_percent: int = TRAIN_PERCENT,
) -> DataFrame:
    """Prepare the dataset for fixed-hyperparameter training: adjusted prices and a label two rows after the last input.

    The label has its own scaler. Writes the same tables as ``prepare_training_dataset``.
    """
    tables = InputTables(spark, data_dir)
    prepared_df = prepare_sequences(
        build_adjusted_features(read_listed_histories(tables), period),
        "test",
        lookback,
        train_percent,
    )
    return _write_dataset(
        tables, Workspace(spark, out_dir), prepared_df, "target", "test"
    )


def lookback_sequences(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Materialize every 60 x 9 input window with its label, for trainers that need prebuilt arrays.

    The 60x data expansion happens after the last shuffle and sort. Writes ``train_sequences`` and ``val_sequences``.
    """
    prepared_df = prepare_sequences(
        build_features(read_listed_histories(InputTables(spark, data_dir)))
    )
    out = Workspace(spark, out_dir)
    columns = ["ticker", "seq_idx", "split", "x", "y"]
    with cached(
        prepared_df.select(
            *BAR_KEY, "seq_idx", "n_train", "split", "y", *FEATURES.values()
        )
    ) as cached_df:
        # Write sequentially: concurrent writes would both miss the cache and compute the features twice.
        val_df = out.publish(
            val_sequences=build_input_windows(
                cached_df, SequenceExtent.HELD_OUT
            ).select(columns)
        )
        train_df = out.publish(
            train_sequences=build_input_windows(
                cached_df, SequenceExtent.TRAINING
            ).select(columns)
        )
    return union_all([train_df, val_df])


def split_counts(
    spark: SparkSession, data_dir: Folders, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Count sequences and batches per stock and split, with each split's date range."""
    n_sequences = F.count("*")
    return (
        read_sequences(InputTables(spark, data_dir))
        .groupBy("ticker", "split")
        .agg(
            n_sequences.alias("n_sequences"),
            F.max("n_total").alias("n_total"),
            F.min("bar_date").alias("first_date"),
            F.max("bar_date").alias("last_date"),
            F.ceil(n_sequences / batch_size).alias("n_batches"),
            ((n_sequences - 1) % batch_size + 1).cast("int").alias("last_batch_size"),
        )
    )


def shuffled_batches(
    spark: SparkSession,
    data_dir: Folders,
    epochs: int = EPOCHS,
    batch_size: int = BATCH_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Assign each stock's training sequences to batches, reshuffled every epoch and deterministic for a given seed."""
    random_key = draws.bits(seed, "batches", "ticker", "epoch", "seq_idx")
    random_order_window = Window.partitionBy("ticker", "epoch").orderBy(
        random_key, "seq_idx"
    )
    return (
        read_sequences(InputTables(spark, data_dir))
        .where("split = 'train'")
        .selectExpr(
            "ticker",
            f"explode(sequence(0, {epochs - 1}, 1)) AS epoch",
            "seq_idx",
            "bar_date",
        )
        .withColumn("slot", F.row_number().over(random_order_window) - 1)
        .withColumn("batch_no", F.expr(f"int(slot div {batch_size})"))
    )
