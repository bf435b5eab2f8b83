"""Jobs that compute price history views and technical indicators per ticker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.execution import materialize, union_all
from seriescast.functions.calendar import add_business_days, format_date, day_name
from seriescast.operators import indicators
from seriescast.operators.bars import (
    BAR_KEY,
    get_accepted_keys,
    adjust,
    repartition_by_ticker,
    filter_last_period,
    filter_by_tickers,
    filter_from_date,
    with_newest_date,
    is_in_last_period,
)
from seriescast.operators.serving import validate_horizon
from seriescast.plans.ingest import upsert_files
from seriescast.plans.readers import read_bars, read_histories
from seriescast.settings import (
    ADJUSTED_PERIOD,
    OHLCV_COLUMNS,
    MAX_HORIZON,
    SEARCH_PERIOD,
)
from seriescast.sources.inputs import Folders, InputTables
from seriescast.sources.tables import Workspace


def _read_returns(spark: SparkSession, data_dir: Folders) -> DataFrame:
    return indicators.with_returns(read_histories(InputTables(spark, data_dir)))


def price_history(
    spark: SparkSession,
    data_dir: Folders,
    period: str = ADJUSTED_PERIOD,
    adjusted: bool = True,
    ticker: str | None = None,
) -> DataFrame:
    """Return adjusted or unadjusted OHLCV bars for a period such as '1mo', '20y' or 'max', for one or all tickers."""
    tables = InputTables(spark, data_dir)
    ticker_filter = F.lit(True) if ticker is None else F.col("ticker") == ticker
    bars = filter_last_period(read_histories(tables).where(ticker_filter), period)
    if ticker is not None and tables["daily_bars"].where(ticker_filter).isEmpty():
        raise ValueError(f"There are no bars for {ticker!r}.")
    return (adjust(bars) if adjusted else bars).select(*BAR_KEY, *OHLCV_COLUMNS)


def period_bars(
    spark: SparkSession,
    data_dir: Folders,
    periods: Sequence[str] = (SEARCH_PERIOD, ADJUSTED_PERIOD),
) -> DataFrame:
    """Return the bars in each lookback period, measured from each ticker's latest bar."""
    matching_periods = F.array(
        *[F.when(is_in_last_period(period), period) for period in periods]
    )
    return (
        with_newest_date(read_histories(InputTables(spark, data_dir)))
        .select(
            F.explode(matching_periods).alias("period_name"),
            *BAR_KEY,
            "close_px",
            "volume",
        )
        .where(F.isnotnull("period_name"))
    )


def adjusted_bars(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Adjust each bar's prices for payouts using the ratio of adjusted close to close."""
    return adjust(read_bars(InputTables(spark, data_dir))).select(
        *BAR_KEY, "factor", *OHLCV_COLUMNS
    )


def calendar_fields(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Derive each bar's weekday (Monday is 0), month, English day name and ISO date."""
    return read_bars(InputTables(spark, data_dir)).select(
        *BAR_KEY,
        F.weekday("bar_date").alias("day_of_week"),
        F.month("bar_date").alias("month_no"),
        day_name("bar_date").alias("day_name"),
        format_date("bar_date").alias("date_text"),
    )


def daily_returns(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute each bar's price change and return. Null closes are forward-filled for the return only."""
    return _read_returns(spark, data_dir).select(
        *BAR_KEY, "close_px", "price_change", "ret"
    )


def moving_averages(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute 20- and 50-bar moving averages of the close; null unless the window is full and has no null closes."""
    averages = [
        indicators.moving_average(window_size).alias(f"ma{window_size}")
        for window_size in (20, 50)
    ]
    return _read_returns(spark, data_dir).select(*BAR_KEY, *averages)


def rolling_volatility(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute daily and annualised volatility from the sample standard deviation of the last 20 daily returns."""
    daily_volatility = _read_returns(spark, data_dir).select(
        *BAR_KEY, indicators.volatility().alias("volatility")
    )
    return daily_volatility.withColumn(
        "annual_volatility", indicators.annualise_volatility(F.col("volatility"))
    )


def bollinger_bands(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute Bollinger Bands two sample standard deviations above and below the 20-bar moving average of the close."""
    bands = indicators.with_bollinger_bands(_read_returns(spark, data_dir))
    return bands.select(
        *BAR_KEY, "close_px", "sma20", "std20", "upper_band", "lower_band"
    )


def relative_strength(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute the 14-day relative strength index and its smoothed gains and losses over each ticker's full history."""
    gain_loss = indicators.with_average_gain_loss(_read_returns(spark, data_dir))
    return gain_loss.select(
        *BAR_KEY,
        "avg_gain",
        "avg_loss",
        indicators.relative_strength_index().alias("rsi"),
    )


def forecast_calendar(
    spark: SparkSession, data_dir: Folders, n_days: int = MAX_HORIZON
) -> DataFrame:
    """Return the ``n_days`` business days after each ticker's latest bar."""
    validate_horizon(n_days)
    last_dates = (
        InputTables(spark, data_dir)["daily_bars"]
        .groupBy("ticker")
        .agg(F.max("bar_date").alias("last_date"))
    )
    return (
        last_dates.selectExpr(
            "ticker", f"explode(sequence(1, {n_days})) AS step", "last_date"
        )
        .withColumn("forecast_date", add_business_days("last_date", F.col("step")))
        .withColumn("date_text", format_date("forecast_date"))
    )


def refresh_indicator_table(
    spark: SparkSession, data_dir: Folders, out_dir: str | None = None
) -> DataFrame:
    """Merge downloaded files and incrementally refresh the ``indicators`` table.

    A bar affects only its own and later indicators, so only tickers with a new or changed close are recomputed, and
    only rows from the earliest change onward are upserted. Changes are detected by comparing closes, which also picks
    up new downloads and files merged by another job. A new workspace has no such backlog, so the bars in the files are
    used as the change set. Returns each ticker's rows from the earliest bar accepted from the files onward.
    """
    tables = InputTables(spark, data_dir)
    out = Workspace(spark, out_dir)
    columns = [*BAR_KEY, *indicators.INDICATORS]
    table = out.table("indicators")
    is_new_workspace = not (table.exists() or out.table("daily_bars").exists())
    if not table.exists():
        table.replace(
            indicators.with_indicators(read_histories(tables)).select(columns)
        )
    bars, incoming_bars = upsert_files(tables, out)

    def get_earliest_dates(**named_dfs: DataFrame) -> DataFrame:
        """Return one row per ticker with its earliest bar date in each named DataFrame, or null where it is absent."""
        dates = union_all(
            df.select("ticker", F.col("bar_date").alias(name))
            for name, df in named_dfs.items()
        )
        return dates.groupBy("ticker").agg(
            *[F.min(name).alias(name) for name in named_dfs]
        )

    closes = bars.select(*BAR_KEY, "close_px")
    changed_bars = (
        incoming_bars
        if is_new_workspace
        else closes.subtract(table.read().select(closes.columns))
    )
    affected_tickers = materialize(
        get_earliest_dates(
            first_change=changed_bars,
            first_delivered=get_accepted_keys(bars, incoming_bars),
        )
    )
    stale_tickers = affected_tickers.where(F.isnotnull("first_change"))
    recomputed_rows = indicators.with_indicators(
        repartition_by_ticker(filter_by_tickers(closes, stale_tickers))
    ).select(columns)
    # The upsert and the result need only these rows, so materialize them to scan the table once for both.
    existing_rows = materialize(
        filter_from_date(
            table.read(), affected_tickers, F.least("first_change", "first_delivered")
        )
    )
    merged_rows = table.merge(
        filter_from_date(recomputed_rows, stale_tickers, "first_change"), existing_rows
    )
    return filter_from_date(merged_rows, affected_tickers, "first_delivered")
