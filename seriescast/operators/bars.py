"""Deduplicate repeated and corrected downloads into one bar per ticker and day.

The raw data can be heavily skewed toward one ticker, so it is always aggregated by ticker *and day* first, using
partial aggregation. That leaves at most 366 rows per ticker per year, and only then is it safe to partition a window
by ticker or collect a ticker's rows into an array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from seriescast.execution import repartition_by_key
from seriescast.functions.calendar import is_in_period
from seriescast.functions.numbers import finite_or_null
from seriescast.settings import BAR_VALUE_COLUMNS, PRICE_COLUMNS

BAR_KEY = ["ticker", "bar_date"]

# Deduplication keeps the row with the highest version, compared in this order. Rows not from a file have no file id.
BAR_VERSION = ("fetched_at", "file_id")


def ticker_date_window(*partition_cols: str) -> WindowSpec:
    """Return a window partitioned by ticker and any extra columns, ordered by ascending date."""
    return Window.partitionBy("ticker", *partition_cols).orderBy("bar_date")


def full_history_window(*partition_cols: str) -> WindowSpec:
    """Return an unbounded window per ticker, ordered like ``ticker_date_window`` so both share one sort and pass."""
    return ticker_date_window(*partition_cols).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def deduplicate_downloads(downloads: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest download per ticker and day, with NaN and infinite prices as null, plus any extra aggregates.

    Rows with the same timestamp are exact duplicates, so ``max_by`` on each column is equivalent to selecting a whole
    row. This keeps the aggregation hash-based and allows column pruning in the scan.
    """
    return downloads.groupBy(BAR_KEY).agg(
        *[
            finite_or_null(F.max_by(name, "fetched_at")).alias(name)
            for name in PRICE_COLUMNS
        ],
        F.max_by("volume", "fetched_at").alias("volume"),
        F.max("fetched_at").alias("fetched_at"),
        *extra_aggs,
    )


def deduplicate_file_bars(file_bars: DataFrame) -> DataFrame:
    """Return the bar with the latest ``fetched_at`` per ticker and day, breaking ties by highest ``file_id``."""
    latest_bars = file_bars.groupBy(BAR_KEY).agg(
        F.max(F.struct(*BAR_VERSION, *BAR_VALUE_COLUMNS)).alias("winner")
    )
    return latest_bars.select(
        *BAR_KEY, *[f"winner.{name}" for name in (*BAR_VALUE_COLUMNS, *BAR_VERSION)]
    )


def upsert_bars(stored_bars: DataFrame, incoming_bars: DataFrame) -> DataFrame:
    """Upsert incoming bars into stored bars, keeping the newer version. Both inputs must be unique by ``BAR_KEY``."""
    stored_version, incoming_version = (
        F.struct(*[f"{side}.{name}" for name in BAR_VERSION])
        for side in ("stored", "offered")
    )
    merge_exprs = [
        f"if(is_newer, offered.{name}, stored.{name}) AS {name}"
        for name in (*BAR_VALUE_COLUMNS, *BAR_VERSION)
    ]
    joined_df = stored_bars.alias("stored").join(
        incoming_bars.alias("offered"), BAR_KEY, "full"
    )
    return joined_df.withColumn(
        "is_newer", incoming_version > stored_version
    ).selectExpr(*BAR_KEY, *merge_exprs)


def get_accepted_keys(bars: DataFrame, incoming_bars: DataFrame) -> DataFrame:
    """Return the keys of incoming file bars whose version is the one stored in ``bars``."""
    return (
        bars.where(F.isnotnull("file_id"))
        .join(incoming_bars, [*BAR_KEY, *BAR_VERSION], "left_semi")
        .select(BAR_KEY)
    )


def filter_by_tickers(df: DataFrame, tickers_df: DataFrame) -> DataFrame:
    """Keep the rows whose ticker is in ``tickers_df``."""
    return df.join(tickers_df.select("ticker"), "ticker", "left_semi")


def filter_from_date(
    df: DataFrame, tickers_df: DataFrame, first_date: Column | str
) -> DataFrame:
    """Keep the rows whose ticker is in ``tickers_df`` and whose date is on or after that ticker's ``first_date``."""
    start_dates = tickers_df.select("ticker", first_date).toDF("_ticker", "_first_date")
    return df.join(
        start_dates, F.expr("ticker = _ticker AND bar_date >= _first_date"), "left_semi"
    )


def repartition_by_ticker(
    bars: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition by ticker for downstream window functions. The bars must be unique by ticker and day."""
    return repartition_by_key(bars, "ticker", sized_like)


def with_newest_date(bars: DataFrame) -> DataFrame:
    """Add ``newest_date``, the date of the ticker's latest bar."""
    return bars.withColumn("newest_date", F.max("bar_date").over(full_history_window()))


def is_in_last_period(period: str) -> Column:
    """Return whether a bar falls within the period, such as '5y', ending on ``newest_date``."""
    return is_in_period("bar_date", "newest_date", period)


def filter_last_period(bars: DataFrame, period: str) -> DataFrame:
    """Keep the bars within the trailing period that ends on each ticker's latest bar."""
    return with_newest_date(bars).where(is_in_last_period(period)).drop("newest_date")


def adjust(bars: DataFrame) -> DataFrame:
    """Adjust prices for dividends and add the adjustment ``factor``."""
    factor = F.try_divide("adj_close", "close_px")
    adjusted_prices = {
        name: F.col(name) * factor for name in ("open_px", "high_px", "low_px")
    }
    return bars.withColumns(
        {"factor": factor, **adjusted_prices, "close_px": F.col("adj_close")}
    ).drop("adj_close")


def price_direction() -> Column:
    """Return 'up' if the close is at or above the open, otherwise 'down'."""
    return F.when(F.col("close_px") >= F.col("open_px"), "up").otherwise("down")
