"""Maintain each ticker's close and volume history in Spark's state store.

A correction to a bar of any age changes the ticker's RSI and scaler, so the full history is needed whenever a bar
arrives. With histories stored as keyed state, the cost of a micro-batch scales with the tickers it affects rather than
with the whole bar table. State grows by at most 28 bytes per ticker per day.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seriescast.functions.numbers import finite_or_null
from seriescast.operators.bars import repartition_by_ticker

# Binary layout of one bar. Missing values are stored as NaN and converted back to null when returned to Spark.
_BAR_DTYPE = np.dtype(
    [("day", "<i4"), ("fetched_at", "<i8"), ("close_px", "<f8"), ("volume", "<f8")]
)

_HISTORY_SCHEMA = (
    "ticker string, days array<int>, closes array<double>, volumes array<double>"
)

# Number of downloaded rows that a task packs at a time, regardless of partition size.
ROWS_PER_CHUNK = 200_000

# Spark batches a stateful function's output by row count only, and each row here holds a full history.
HISTORY_BATCH_CONFIG = {"spark.sql.execution.arrow.maxRecordsPerBatch": "250"}


def _is_last_in_group(values: np.ndarray) -> np.ndarray:
    return np.append(values[:-1] != values[1:], True)


def _get_latest_per_day(bars: np.ndarray) -> np.ndarray:
    sorted_bars = bars[np.lexsort((bars["fetched_at"], bars["day"]))]
    return sorted_bars[_is_last_in_group(sorted_bars["day"])]


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of roughly ``ROWS_PER_CHUNK`` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= ROWS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _pack_by_ticker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each chunk and pack it into one row per ticker, to reduce the shuffle size of hot tickers.

    This is a manual map-side combine, because Spark does not allow a built-in aggregation before a stateful operator.
    """
    for chunk in _iter_chunks(batches):
        bars = np.rec.fromarrays(
            [chunk[name].to_numpy() for name in _BAR_DTYPE.names], _BAR_DTYPE
        ).view(np.ndarray)
        tickers = (
            chunk["ticker"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        ticker_ids = tickers.indices.to_numpy()
        sort_idx = np.lexsort((bars["fetched_at"], bars["day"], ticker_ids))
        latest_idx = sort_idx[
            _is_last_in_group(ticker_ids[sort_idx])
            | _is_last_in_group(bars["day"][sort_idx])
        ]
        bars_by_ticker = np.split(
            bars[latest_idx], np.cumsum(np.bincount(ticker_ids[latest_idx]))[:-1]
        )
        yield pa.record_batch(
            {
                "ticker": tickers.dictionary,
                "bars": [group.tobytes() for group in bars_by_ticker],
            }
        )


def _update_history_state(
    key: tuple[str], arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a ticker's incoming bars into its state and emit the full history if it changed.

    An unchanged ticker emits a row of nulls, because a worker buffers all states until it has enough rows to flush.
    """
    previous_state = bytes(state.get[0]) if state.exists else b""
    bars = np.frombuffer(previous_state, _BAR_DTYPE)
    for pdf in arrivals:
        bars = _get_latest_per_day(
            np.concatenate([bars, np.frombuffer(b"".join(pdf["bars"]), _BAR_DTYPE)])
        )
    days = closes = volumes = [None]
    if bars.tobytes() != previous_state:
        state.update((bars.tobytes(),))
        days, closes, volumes = (
            [bars[name].copy()] for name in ("day", "close_px", "volume")
        )
    yield pd.DataFrame(
        {"ticker": key, "days": days, "closes": closes, "volumes": volumes}
    )


def stream_changed_histories(downloads_df: DataFrame) -> DataFrame:
    """Return a stream of the tickers whose bars changed, each with all its ``dates``, ``closes`` and ``volumes``.

    Start the query with ``HISTORY_BATCH_CONFIG``; otherwise a Python worker buffers up to 10,000 histories at a time.
    """
    numeric_df = downloads_df.select(
        "ticker",
        F.unix_date("bar_date").alias("day"),
        F.unix_micros("fetched_at").alias("fetched_at"),
        finite_or_null("close_px").alias("close_px"),
        F.col("volume").cast("double"),
    )
    return (
        numeric_df.mapInArrow(_pack_by_ticker, "ticker string, bars binary")
        .groupBy("ticker")
        .applyInPandasWithState(
            _update_history_state,
            _HISTORY_SCHEMA,
            "bars binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
        .where(F.isnotnull("days"))
        .select(
            "ticker",
            F.transform("days", F.date_from_unix_date).alias("dates"),
            "closes",
            "volumes",
        )
    )


def explode_histories(histories_df: DataFrame) -> DataFrame:
    """Explode a ``stream_changed_histories`` micro-batch into one row per bar, partitioned for window functions."""
    bars = F.inline(F.arrays_zip("dates", "closes", "volumes")).alias(
        "bar_date", "close_px", "volume"
    )
    return repartition_by_ticker(histories_df).select("ticker", bars)
