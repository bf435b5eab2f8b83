"""Per-ticker feature engineering and min-max scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.functions.calendar import max_days_in_period
from seriescast.functions.numbers import span
from seriescast.operators.bars import (
    adjust,
    ticker_date_window,
    filter_last_period,
    full_history_window,
)
from seriescast.operators.indicators import annualise_volatility, with_indicators
from seriescast.operators.profile import aggregate_per_column
from seriescast.settings import (
    ADJUSTED_PERIOD,
    OHLCV_COLUMNS,
    FEATURES,
    MIN_ADJUSTED_BARS,
    SEARCH_PERIOD,
)


def with_features(bars: DataFrame, period: str) -> DataFrame:
    """Add feature columns to bars already filtered to ``period``. Rows with null features are kept."""
    calendar_features = {
        "day_of_week": F.weekday("bar_date"),
        "month_no": F.month("bar_date"),
    }
    return with_indicators(bars, max_bars=max_days_in_period(period)).withColumns(
        calendar_features
    )


def build_features(bars: DataFrame, period: str = SEARCH_PERIOD) -> DataFrame:
    """Build complete feature rows for each ticker's trailing period, with the close as ``target``.

    The period filter is applied first, so the earliest bars of the period are lost to indicator warm-up.
    """
    features_df = with_features(filter_last_period(bars, period), period).dropna(
        subset=list(FEATURES)
    )
    return features_df.withColumn("target", F.col("close_px"))


def build_adjusted_features(
    bars: DataFrame, period: str = ADJUSTED_PERIOD
) -> DataFrame:
    """Build complete feature rows from adjusted prices, with annualised volatility and the next close as ``target``.

    Incomplete bars are dropped before computing the indicators, and tickers with too few remaining bars are excluded.
    """
    complete_bars = adjust(filter_last_period(bars, period)).dropna(
        subset=list(OHLCV_COLUMNS)
    )
    bars_with_count = complete_bars.withColumn(
        "n_bars", F.count("*").over(full_history_window())
    )
    return (
        with_features(
            bars_with_count.where(F.col("n_bars") >= MIN_ADJUSTED_BARS), period
        )
        .dropna(subset=list(FEATURES))
        .withColumns(
            {
                "volatility": annualise_volatility(F.col("volatility")),
                "target": F.lead("close_px").over(ticker_date_window()),
            }
        )
        .where(F.isnotnull("target"))
    )


def with_scaling_bounds(
    df: DataFrame, fitted_on: Column | None = None, per: Sequence[str] = ()
) -> DataFrame:
    """Add ``NAME_lo`` and ``NAME_hi``, the per-ticker min and max of each feature and of the target.

    By default the bounds use all rows, including held-out ones. The rows are already partitioned by ticker, so a window
    avoids both a shuffle and a join against a table that grows with the number of tickers. ``per`` lists extra
    partition columns, giving each group within a ticker its own bounds.
    """
    window, bounds = full_history_window(*per), {}
    for name in (*FEATURES, "target"):
        value = F.col(name) if fitted_on is None else F.when(fitted_on, F.col(name))
        bounds |= {
            f"{name}_lo": F.min(value).over(window),
            f"{name}_hi": F.max(value).over(window),
        }
    return df.withColumns(
        {name: bound.cast("double") for name, bound in bounds.items()}
    )


def min_max_scale(col_name: str) -> Column:
    """Scale a column so that its bounds map to [0, 1], without clipping."""
    return F.expr(f"{col_name} - {col_name}_lo") / span(
        f"{col_name}_lo", f"{col_name}_hi"
    )


def to_price(output: Column) -> Column:
    """Convert a scaled target back to price units, without clipping."""
    return output.cast("double") * span("target_lo", "target_hi") + F.col("target_lo")


def with_scaled_features(df_with_bounds: DataFrame) -> DataFrame:
    """Add the scaled features and the scaled target ``y``, in single precision."""
    aliases = FEATURES | {"target": "y"}
    return df_with_bounds.withColumns(
        {alias: min_max_scale(name).cast("float") for name, alias in aliases.items()}
    )


def build_bounds_table(
    df: DataFrame, col_names: Sequence[str] = tuple(FEATURES)
) -> DataFrame:
    """Return one row per ticker and column, with the column's index, min, max and span."""

    def build_aggregates(name: str) -> dict[str, Column]:
        value = F.col(name).cast("double")
        return {
            "feature_no": F.lit(col_names.index(name)),
            "lo": F.min(value),
            "hi": F.max(value),
        }

    return aggregate_per_column(
        df, ["ticker"], col_names, build_aggregates, named_in="feature"
    ).withColumn("span", span("lo", "hi"))
