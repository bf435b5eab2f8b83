"""Streaming jobs that update bars, indicators and forecasts from downloads, files and trades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriescast.execution import (
    cached,
    materialize,
    get_max_partitions,
    run_concurrently,
)
from seriescast.operators import serving
from seriescast.operators.bars import (
    deduplicate_downloads,
    deduplicate_file_bars,
    filter_by_tickers,
)
from seriescast.operators.indicators import compute_latest_indicators
from seriescast.operators.sequences import SequenceExtent
from seriescast.operators.trades import rejected_trades, summarise_trades, trade_bars
from seriescast.session import defaults
from seriescast.settings import HORIZON
from seriescast.sources.bar_files import select_valid_bars, parse_lines, rejected_lines
from seriescast.sources.inputs import Folders, InputTables
from seriescast.sources.schemas import MERGED_BARS_SCHEMA, SCHEMAS
from seriescast.sources.tables import Workspace
from seriescast.streaming.histories import (
    HISTORY_BATCH_CONFIG,
    explode_histories,
    stream_changed_histories,
)
from seriescast.streaming.runner import RunningStream, computed, start

LATEST_INDICATORS_SCHEMA = (
    "ticker string, n_bars bigint, bar_date date, close_px double, ret double, ma20 double, ma50 double, "
    "volatility double, rsi double"
)
LATEST_FORECASTS_SCHEMA = "ticker string, status string, run_id string, last_date date, forecast array<double>"


def keep_bars(
    downloads: DataFrame, out_dir: str | None = None, every: str | None = None
) -> RunningStream:
    """Upsert streaming downloads into ``daily_bars``. A late-arriving older download never overwrites a newer one."""
    workspace = Workspace(downloads.sparkSession, out_dir)
    bars_table = workspace.table("daily_bars", SCHEMAS["daily_bars"])

    def process_batch(batch_df: DataFrame, label: str) -> None:
        bars_table.upsert(deduplicate_downloads(batch_df), label)

    return start(
        downloads, workspace, "downloads", process_batch, bars_table.read, every
    )


def keep_file_bars(
    files: DataFrame, out_dir: str | None = None, every: str | None = None
) -> RunningStream:
    """Parse incoming CSV downloads, upserting valid bars into ``daily_bars`` and rejects into ``rejected_lines``."""
    workspace = Workspace(files.sparkSession, out_dir)
    bars_table = workspace.table("daily_bars", MERGED_BARS_SCHEMA)
    rejected_table = workspace.table("rejected_lines")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(parse_lines(batch_df)) as lines_df:
            run_concurrently(
                workspace.spark,
                lambda: bars_table.upsert(
                    deduplicate_file_bars(select_valid_bars(lines_df)), label
                ),
                lambda: rejected_table.upsert(rejected_lines(lines_df), label),
            )

    return start(files, workspace, "files", process_batch, bars_table.read, every)


def keep_trade_bars(
    trades: DataFrame, out_dir: str | None = None, every: str | None = None
) -> RunningStream:
    """Aggregate streaming trades into ``trade_bars``. A late trade still updates the bar for its day.

    The state store holds the trades seen so far and the running bars. Invalid trades go to ``rejected_trades``.
    """
    workspace = Workspace(trades.sparkSession, out_dir)
    summary_df = summarise_trades(trades)
    bars_table = workspace.table("trade_bars", trade_bars(summary_df).schema)
    rejected_table = workspace.table("rejected_trades")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with computed(batch_df) as changed_df:
            run_concurrently(
                workspace.spark,
                lambda: bars_table.upsert(trade_bars(changed_df), label),
                lambda: rejected_table.append(rejected_trades(changed_df), label),
            )

    return start(summary_df, workspace, "trades", process_batch, bars_table.read, every)


def keep_indicators(
    downloads: DataFrame, out_dir: str | None = None, every: str | None = None
) -> RunningStream:
    """Upsert each ticker's latest return, moving averages, volatility and RSI into ``latest_indicators``."""
    workspace = Workspace(downloads.sparkSession, out_dir)
    indicators_table = workspace.table("latest_indicators", LATEST_INDICATORS_SCHEMA)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with computed(batch_df) as changed_df:
            indicators_table.upsert(compute_latest_indicators(changed_df), label)

    with defaults(workspace.spark, HISTORY_BATCH_CONFIG):
        return start(
            stream_changed_histories(downloads),
            workspace,
            "indicators",
            process_batch,
            indicators_table.read,
            every,
        )


def keep_forecasts(
    downloads: DataFrame,
    data_dir: Folders,
    out_dir: str | None = None,
    every: str | None = None,
    n_days: int = HORIZON,
) -> RunningStream:
    """Recompute a stock's forecast whenever its bars change, using the networks being served at job startup.

    ``latest_forecasts`` has one row per stock with its status, so the forecast is cleared if a stock is no longer
    ready. The networks are bucketed by ticker, and each micro-batch reads only the buckets for its stocks.
    """
    serving.validate_horizon(n_days)
    workspace = Workspace(downloads.sparkSession, out_dir)
    bucket = F.pmod(F.hash("ticker"), F.lit(get_max_partitions(workspace.spark))).alias(
        "bucket"
    )
    serving_networks_df = serving.get_serving_networks(
        InputTables(workspace.spark, data_dir)
    ).select("*", bucket)
    bucketed_df = materialize(
        serving_networks_df.repartition("bucket"), partition_by="bucket"
    )
    forecasts_table = workspace.table("latest_forecasts", LATEST_FORECASTS_SCHEMA)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with computed(batch_df) as changed_df:
            affected_buckets = [
                row.bucket for row in changed_df.select(bucket).distinct().collect()
            ]
            networks_df = bucketed_df.where(F.col("bucket").isin(affected_buckets))
            series_df = serving.build_stock_series(
                explode_histories(
                    filter_by_tickers(changed_df, networks_df.where("status = 'ok'"))
                ),
                SequenceExtent.LAST,
            )
            state_df = serving.build_serving_state(
                filter_by_tickers(networks_df, changed_df), series_df, changed_df
            )
            forecasts_df = serving.with_forecast(state_df, n_days)
            forecasts_table.upsert(
                forecasts_df.select(
                    "ticker", "status", "run_id", "last_date", "forecast"
                ),
                label,
            )

    def read_result() -> DataFrame:
        steps_df = serving.explode_forecast(forecasts_table.read())
        return steps_df.selectExpr(
            "ticker", "step", "last_date AS as_of", "forecast_date", "predicted"
        )

    with defaults(workspace.spark, HISTORY_BATCH_CONFIG):
        return start(
            stream_changed_histories(downloads),
            workspace,
            "forecasts",
            process_batch,
            read_result,
            every,
        )
