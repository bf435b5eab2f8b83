"""Aggregate trades into daily bars. The same query plan works for batch and streaming input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.functions.calendar import to_utc_date
from seriescast.functions.numbers import finite_or_null
from seriescast.settings import OHLCV_COLUMNS


def _rejection_reason() -> Column:
    """Return the reason a trade is invalid, or null if it is valid."""
    has_valid_price = (finite_or_null("price") > 0).eqNullSafe(True)
    has_valid_quantity = (F.col("quantity") > 0).eqNullSafe(True)
    return F.when(~has_valid_price, "bad_price").when(
        ~has_valid_quantity, "bad_quantity"
    )


def summarise_trades(trades_df: DataFrame) -> DataFrame:
    """Aggregate valid trades per ticker and UTC day, and keep each invalid trade as its own row in ``rejected``.

    A single aggregation produces both kinds of row, so trades are read and deduplicated only once. Timestamp ties are
    broken by trade id.
    """
    reason = _rejection_reason()
    sort_key = F.struct("trade_ts", "trade_id")
    rejected = F.when(
        reason.isNotNull(),
        F.struct("trade_id", "trade_ts", "price", "quantity", reason.alias("reason")),
    )
    return (
        trades_df.distinct()
        .groupBy("ticker", F.window("trade_ts", "1 day"), rejected.alias("rejected"))
        .agg(
            F.min_by("price", sort_key).alias("open_px"),
            F.max("price").alias("high_px"),
            F.min("price").alias("low_px"),
            F.max_by("price", sort_key).alias("close_px"),
            F.sum("quantity").alias("volume"),
            F.count("*").alias("n_trades"),
        )
    )


def trade_bars(summary_df: DataFrame) -> DataFrame:
    """Select the daily bars from a trade summary."""
    bar_date = to_utc_date("window.start").alias("bar_date")
    return summary_df.where(F.isnull("rejected")).select(
        "ticker", bar_date, *OHLCV_COLUMNS, "n_trades"
    )


def rejected_trades(summary_df: DataFrame) -> DataFrame:
    """Select the rejected trades from a trade summary, each with its ``reason``."""
    return summary_df.where(F.isnotnull("rejected")).select("ticker", "rejected.*")
