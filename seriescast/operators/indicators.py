"""Technical indicators of the close price, computed with window functions over bars unique by ticker and date.

``with_returns`` is the first window pass; the other indicators read its columns and share a second pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriescast.operators.bars import ticker_date_window
from seriescast.settings import RSI_DAYS, TRADING_DAYS_PER_YEAR

INDICATORS = ("close_px", "ret", "ma20", "ma50", "volatility", "rsi")

# Moving averages are built from partial sums over this many bars.
BARS_PER_PARTIAL_SUM = 10
MAX_WINDOW_LENGTH = 50


def _rolling_aggregate(
    agg_func: Callable[[str], Column], col_name: str, length: int
) -> Column:
    """Aggregate the last ``length`` bars, including the current one; null unless all ``length`` values are present."""
    window = ticker_date_window().rowsBetween(1 - length, 0)
    return F.when(
        F.count(col_name).over(window) == length, agg_func(col_name).over(window)
    )


def with_returns(bars: DataFrame) -> DataFrame:
    """Add a zero-based ``bar_no``, ``price_change``, ``ret`` and ``close_sum``.

    Missing closes are forward-filled only when computing ``ret``.
    """
    window = ticker_date_window()
    close = F.col("close_px")
    last_known_close = F.col("_known_close")
    first_pass_cols = {
        "bar_no": F.row_number().over(window) - 1,
        "price_change": close - F.lag(close).over(window),
        "close_sum": _rolling_aggregate(F.sum, "close_px", BARS_PER_PARTIAL_SUM),
        "_known_close": F.last(close, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    daily_return = (
        F.try_divide(F.coalesce(close, last_known_close), last_known_close) - 1
    )
    return (
        bars.withColumns(first_pass_cols)
        .withColumn("ret", daily_return)
        .drop("_known_close")
    )


def moving_average(length: int) -> Column:
    """Return the mean of the last ``length`` closes, or null if any is missing.

    ``length`` must be a multiple of ``BARS_PER_PARTIAL_SUM``. Spark recomputes a sliding frame for every row, so a few
    short partial sums are much cheaper than one long frame. Differencing a cumulative sum would be cheaper still, but
    its floating-point error would make a constant series appear to vary.
    """
    if length < 1 or length % BARS_PER_PARTIAL_SUM:
        raise ValueError(
            f"A moving average covers a multiple of {BARS_PER_PARTIAL_SUM} bars, not {length}."
        )
    lagged_sums = [
        F.lag("close_sum", lag).over(ticker_date_window())
        for lag in range(BARS_PER_PARTIAL_SUM, length, BARS_PER_PARTIAL_SUM)
    ]
    return sum(lagged_sums, F.col("close_sum")) / length


def volatility(length: int = 20) -> Column:
    """Return the sample standard deviation of the last ``length`` daily returns."""
    return _rolling_aggregate(F.stddev_samp, "ret", length)


def annualise_volatility(daily_volatility: Column) -> Column:
    """Scale daily volatility to a year of trading days."""
    return daily_volatility * math.sqrt(TRADING_DAYS_PER_YEAR)


def with_bollinger_bands(returns_df: DataFrame) -> DataFrame:
    """Add the 20-bar mean ``sma20``, sample standard deviation ``std20``, and bands at two standard deviations."""
    stats_df = returns_df.withColumns(
        {
            "sma20": moving_average(20),
            "std20": _rolling_aggregate(F.stddev_samp, "close_px", 20),
        }
    )
    return stats_df.withColumns(
        {
            "upper_band": F.expr("sma20 + 2 * std20"),
            "lower_band": F.expr("sma20 - 2 * std20"),
        }
    )


def with_average_gain_loss(
    returns_df: DataFrame, max_bars: float = math.inf
) -> DataFrame:
    """Add the exponentially smoothed ``avg_gain`` and ``avg_loss`` of the close, both null during warm-up.

    Passing ``max_bars``, a known upper bound on bars per ticker, can avoid two sorts.
    """
    change = F.col("price_change")
    is_warmed_up = F.col("bar_no") >= RSI_DAYS - 1
    gain_loss = {
        "avg_gain": F.greatest(change, F.lit(0.0)),
        "avg_loss": F.greatest(-change, F.lit(0.0)),
    }
    smoothed_df = with_exponential_moving_averages(
        returns_df, gain_loss, 1 / RSI_DAYS, max_bars
    )
    return smoothed_df.withColumns(
        {name: F.when(is_warmed_up, F.col(name)) for name in gain_loss}
    )


def relative_strength_index() -> Column:
    """Return the RSI, from 0 to 100, based on ``avg_gain`` and ``avg_loss``. A series with no losses has RSI 100."""
    return F.expr("if(avg_loss = 0, 100, 100 - 100 / (1 + avg_gain / avg_loss))")


def _rolling_indicators() -> dict[str, Column]:
    return {
        "ma20": moving_average(20),
        "ma50": moving_average(50),
        "volatility": volatility(),
    }


def with_indicators(bars: DataFrame, max_bars: float = math.inf) -> DataFrame:
    """Add ``bar_no`` and all of ``INDICATORS``."""
    gain_loss_df = with_average_gain_loss(with_returns(bars), max_bars)
    return gain_loss_df.withColumns(_rolling_indicators()).withColumn(
        "rsi", relative_strength_index()
    )


def _last_average_gain_loss(closes_col: str) -> Column:
    """Return the final ``avg_gain`` and ``avg_loss`` for an array of closes."""

    def update_averages(acc: Column, close: Column) -> Column:
        changes = {"avg_gain": close - acc["close"], "avg_loss": acc["close"] - close}
        averages = [
            (
                (acc[name] * (RSI_DAYS - 1) + F.greatest(change, F.lit(0.0))) / RSI_DAYS
            ).alias(name)
            for name, change in changes.items()
        ]
        return F.struct(close.alias("close"), *averages)

    return F.aggregate(
        closes_col,
        F.expr("struct(double(NULL) AS close, 0D AS avg_gain, 0D AS avg_loss)"),
        update_averages,
    )


def compute_latest_indicators(packed_df: DataFrame) -> DataFrame:
    """Compute ``INDICATORS`` for each ticker's latest bar, given one row of ordered ``dates`` and ``closes`` each.

    Only RSI needs the full history, and a single array aggregation computes it. The window functions receive just the
    bars they need: those in the longest window, plus the last non-null close before them.
    """
    n_older = F.size("closes") - MAX_WINDOW_LENGTH
    position = F.col("place")
    last_known_index = F.array_max(
        F.transform(
            "closes", lambda close, i: F.when(close.isNotNull() & (i < n_older), i)
        )
    )
    bars = F.arrays_zip(
        F.col("dates").alias("bar_date"), F.col("closes").alias("close_px")
    )
    n_bars = F.size("closes").cast("bigint")
    summary_cols = {
        "n_bars": n_bars,
        "last_known": last_known_index,
        "moves": _last_average_gain_loss("closes"),
    }
    return (
        packed_df.withColumns(summary_cols)
        .select("ticker", *summary_cols, F.posexplode(bars).alias("place", "bar"))
        .where(
            (position >= F.col("n_bars") - MAX_WINDOW_LENGTH)
            | (position == F.col("last_known"))
        )
        .select("ticker", "n_bars", "place", "bar.*", "moves.*")
        .transform(with_returns)
        .withColumns(_rolling_indicators())
        .where(position == F.col("n_bars") - 1)
        .withColumn(
            "rsi", F.when(F.col("n_bars") >= RSI_DAYS, relative_strength_index())
        )
        .select("ticker", "n_bars", "bar_date", *INDICATORS)
    )


def with_exponential_moving_averages(
    bars: DataFrame, values: dict[str, Column], alpha: float, max_bars: float = math.inf
) -> DataFrame:
    """Add ``ema = (1 - alpha) * previous ema + alpha * value`` per ticker in ``bar_no`` order, starting from 0.

    The recurrence is computed as a cumulative sum with growing weights, divided by the current weight. To avoid
    overflow on a long history, the weights run from 1e-165 to 1e165 within a block of bars and reset in the next block,
    where the previous block's final EMA is decayed and added. Contributions from older blocks have decayed below the
    smallest double.
    """
    decay = 1 - alpha
    half_block = math.ceil(-165 / math.log10(decay))
    block_size = 2 * half_block
    offset = F.col("bar_no") % block_size
    weight = F.col("_weight")
    bars = bars.withColumns(
        {
            "_block": F.expr(f"bar_no div {block_size}"),
            "_weight": F.pow(decay, half_block - offset),
        }
    )

    is_single_block = max_bars <= block_size
    block_window = (
        ticker_date_window()
        if is_single_block
        else Window.partitionBy("ticker", "_block").orderBy("bar_date")
    )
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    block_emas = {
        name: F.sum(value * weight).over(cumulative_window) / weight * alpha
        for name, value in values.items()
    }
    bars = bars.withColumns(block_emas)
    if not is_single_block:
        preceding_window = ticker_date_window().rowsBetween(
            Window.unboundedPreceding, -1
        )
        is_block_end = offset == block_size - 1
        prev_block_emas = {
            name: F.last(F.when(is_block_end, F.col(name)), ignorenulls=True).over(
                preceding_window
            )
            for name in values
        }
        decay_factor = decay ** (half_block + 1) / weight
        bars = bars.withColumns(
            {
                name: F.col(name) + F.zeroifnull(prev_block_emas[name]) * decay_factor
                for name in values
            }
        )
    return bars.drop("_block", "_weight")
