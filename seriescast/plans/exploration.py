"""Jobs that profile the price data and build chart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriescast.execution import cached
from seriescast.functions.numbers import finite_or_null
from seriescast.operators import profile
from seriescast.operators.bars import (
    BAR_KEY,
    adjust,
    ticker_date_window,
    price_direction,
    repartition_by_ticker,
    filter_last_period,
    deduplicate_downloads,
)
from seriescast.operators.indicators import (
    annualise_volatility,
    volatility,
    with_bollinger_bands,
    with_returns,
)
from seriescast.plans.readers import read_bars, read_histories
from seriescast.settings import ADJUSTED_PERIOD, BAR_VALUE_COLUMNS, OHLCV_COLUMNS
from seriescast.sources.inputs import Folders, InputTables
from seriescast.sources.tables import Workspace

RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def exploration_report(
    spark: SparkSession,
    data_dir: Folders,
    out_dir: str | None = None,
    period: str = ADJUSTED_PERIOD,
) -> DataFrame:
    """Clean and profile each ticker's adjusted history, and return the chart data.

    Writes ``chart_rows`` (candles, volume direction, returns, bands, volatility), ``null_counts`` (computed before
    dropping incomplete bars), and ``statistics`` and ``return_histogram`` (computed after).
    """
    bars = filter_last_period(
        read_histories(InputTables(spark, data_dir)), period
    ).withColumn("direction", price_direction())
    out = Workspace(spark, out_dir)
    candle_columns = [*BAR_KEY, *OHLCV_COLUMNS, "direction"]
    with cached(adjust(bars).select(candle_columns)) as adjusted_bars:
        # Warm the cache with the cheapest write first; otherwise each concurrent write would sort and adjust the bars.
        out.publish(null_counts=profile.count_nulls(adjusted_bars, OHLCV_COLUMNS))
        clean_bars = adjusted_bars.dropna(subset=list(OHLCV_COLUMNS))
        returns = with_returns(clean_bars)
        chart_rows = with_bollinger_bands(
            returns.withColumn("annual_volatility", annualise_volatility(volatility()))
        )
        return out.publish(
            chart_rows=chart_rows.select(
                *candle_columns,
                "ret",
                "sma20",
                "upper_band",
                "lower_band",
                "annual_volatility",
            ),
            statistics=profile.describe(clean_bars, OHLCV_COLUMNS),
            return_histogram=profile.histogram_of_returns(returns),
        )


def first_bars(spark: SparkSession, data_dir: Folders, n_bars: int = 5) -> DataFrame:
    """Return the earliest ``n_bars`` bars for each ticker."""
    ranked_bars = read_bars(InputTables(spark, data_dir)).withColumn(
        "place", F.row_number().over(ticker_date_window())
    )
    return ranked_bars.where(F.col("place") <= n_bars).selectExpr(
        "ticker", "place - 1 AS bar_no", "bar_date", *OHLCV_COLUMNS
    )


def null_counts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count nulls per ticker and bar column."""
    return profile.count_nulls(
        read_bars(InputTables(spark, data_dir)), BAR_VALUE_COLUMNS
    )


def describe_bars(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per ticker and column, over complete bars."""
    return profile.describe(
        read_histories(InputTables(spark, data_dir)).dropna(
            subset=list(BAR_VALUE_COLUMNS)
        ),
        BAR_VALUE_COLUMNS,
    )


def return_histogram(
    spark: SparkSession, data_dir: Folders, bins: int = 40, width: float = 0.005
) -> DataFrame:
    """Count each ticker's daily returns in equal-width bins around zero, clamping outliers to the outermost bins."""
    return profile.histogram_of_returns(
        with_returns(read_histories(InputTables(spark, data_dir))), bins, width
    )


def candles_with_volume(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Return complete OHLCV candles, each labelled as an up or down day."""
    candles = read_bars(InputTables(spark, data_dir)).dropna(subset=list(OHLCV_COLUMNS))
    return candles.select(
        *BAR_KEY, *OHLCV_COLUMNS, price_direction().alias("direction")
    )


def bar_quality_report(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Report duplicates, revisions, date gaps and invalid prices in each ticker's downloads."""
    tables = InputTables(spark, data_dir)
    finite_close = finite_or_null("close_px")
    bars = deduplicate_downloads(
        tables["daily_bars"],
        F.count("*").alias("n_rows"),
        (F.min(finite_close) < F.max(finite_close)).alias("revised"),
    )
    report = (
        repartition_by_ticker(bars)
        .withColumn(
            "gap", F.datediff("bar_date", F.lag("bar_date").over(ticker_date_window()))
        )
        .groupBy("ticker")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_bars"),
            F.count_if("revised").alias("n_revised"),
            F.count_if(F.isnull("close_px")).alias("n_null_close"),
            F.count_if(F.col("close_px") <= 0).alias("n_nonpositive_close"),
            F.count_if(F.col("high_px") < F.col("low_px")).alias("n_inverted"),
            F.min("bar_date").alias("first_date"),
            F.max("bar_date").alias("last_date"),
            F.max("gap").alias("longest_gap"),
        )
    )
    flagged_report = report.join(
        tables["stocks"].select("ticker", F.lit(True).alias("listed")), "ticker", "left"
    )
    return flagged_report.select(
        "ticker", F.isnotnull("listed").alias("listed"), *report.columns[1:]
    )


def approx_describe_bars(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Profile all raw downloads in one scan, using sketches to estimate quartiles and the distinct ticker count."""
    return profile.approx_describe(
        InputTables(spark, data_dir)["daily_bars"], BAR_VALUE_COLUMNS
    )


def approx_return_quantiles(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Compute approximate quantiles of daily returns per year across all tickers, including the tails."""
    returns = with_returns(read_histories(InputTables(spark, data_dir))).where(
        F.isnotnull("ret")
    )
    returns_with_year = returns.withColumn("year_no", F.year("bar_date"))
    return profile.approx_quantiles(
        returns_with_year, "year_no", "ret", RETURN_QUANTILES
    )
