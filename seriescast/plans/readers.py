"""Shared readers that build bars, sequences and serving state from the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seriescast.operators import serving
from seriescast.operators.bars import (
    repartition_by_ticker,
    deduplicate_downloads,
    filter_by_tickers,
)
from seriescast.operators.features import build_features
from seriescast.operators.sequences import (
    SequenceExtent,
    select_targets,
    with_sequences,
)
from seriescast.sources.inputs import InputTables
from seriescast.sources.tables import Workspace


def read_bars(tables: InputTables) -> DataFrame:
    """Read the daily bars, deduplicated by ticker and date."""
    return deduplicate_downloads(tables["daily_bars"])


def read_histories(tables: InputTables) -> DataFrame:
    """Read all bars, partitioned by ticker for window functions."""
    return repartition_by_ticker(read_bars(tables))


def read_listed_histories(tables: InputTables) -> DataFrame:
    """Read the listed stocks' bars, partitioned by ticker for window functions."""
    return repartition_by_ticker(filter_by_tickers(read_bars(tables), tables["stocks"]))


def read_sequences(tables: InputTables) -> DataFrame:
    """Return one unscaled row per sequence for each listed stock."""
    return select_targets(with_sequences(build_features(read_listed_histories(tables))))


def read_ready_stocks(tables: InputTables, extent: SequenceExtent) -> DataFrame:
    """Return the stocks that can be served, each with its model and the part of its series selected by ``extent``."""
    series = serving.build_stock_series(read_listed_histories(tables), extent)
    return serving.get_ready_stocks(serving.get_serving_networks(tables), series)


def read_serving_state(
    tables: InputTables, extent: SequenceExtent, preloaded_dir: str | None = None
) -> DataFrame:
    """Like ``read_ready_stocks``, but return all listed stocks, with ``status`` 'ready' for those that can be served.

    If ``preloaded_dir`` is set, read the state that the preload job wrote there, which always uses the held-out extent.
    """
    if preloaded_dir:
        return Workspace(tables.spark, preloaded_dir).table("serving_state").read()
    series = serving.build_stock_series(read_listed_histories(tables), extent)
    return serving.build_serving_state(
        serving.get_serving_networks(tables), series, tables["daily_bars"]
    )
