"""Tests that Python worker memory in the history streams is bounded, regardless of a task's row and ticker counts."""

import random
from functools import partial
from itertools import repeat
from types import SimpleNamespace

import pyarrow as pa
import pytest

from seriescast.streaming import bars, histories, runner
from tests.support.tables import make_history
from tests.test_streaming import LandingFolder

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def make_downloads_batch(rows):
    """Build an Arrow batch from (ticker, day, fetched_at) tuples. Close and volume are both set to ``fetched_at``."""
    tickers, days, fetch_times = map(list, zip(*rows))
    values = [float(fetched_at) for fetched_at in fetch_times]
    return pa.record_batch(
        {
            "ticker": tickers,
            "day": days,
            "fetched_at": fetch_times,
            "close_px": values,
            "volume": values,
        }
    )


def run_state_update(ticker, packed_pdf, stored=None):
    state = SimpleNamespace(
        exists=stored is not None, get=(stored,), update=lambda _: None
    )
    return list(
        histories._update_history_state(
            (ticker,), iter([packed_pdf[packed_pdf["ticker"] == ticker]]), state
        )
    )


def test_large_partition_is_packed_incrementally():
    batches = repeat(make_downloads_batch([("A", day, 0) for day in range(1000)]), 2000)
    next(histories._pack_by_ticker(batches))
    assert len(list(batches)) > 1500


def test_keeps_latest_download_per_day_across_chunks(monkeypatch):
    monkeypatch.setattr(histories, "ROWS_PER_CHUNK", 16)
    days_by_ticker = {"A": [0, 1, 2, 3, 4], "B": [4], "C": [4, 5, 6, 7, 8]}
    rows = [
        (ticker, day, day + delay)
        for ticker in days_by_ticker
        for day in days_by_ticker[ticker]
        for delay in range(4)
    ]
    random.Random(0).shuffle(rows)
    batches = (make_downloads_batch(rows[i : i + 5]) for i in range(0, len(rows), 5))
    packed_pdf = pa.Table.from_batches(histories._pack_by_ticker(batches)).to_pandas()
    for ticker, days in days_by_ticker.items():
        (result_pdf,) = run_state_update(ticker, packed_pdf)
        assert list(result_pdf["days"][0]) == days and list(
            result_pdf["closes"][0]
        ) == [day + 3 for day in days]


def test_unchanged_ticker_emits_placeholder_row_counting_towards_batch_size():
    packed_pdf = next(
        histories._pack_by_ticker(iter([make_downloads_batch([("A", 0, 0)])]))
    ).to_pandas()
    assert [
        list(pdf["days"])
        for pdf in run_state_update("A", packed_pdf, stored=packed_pdf["bars"][0])
    ] == [[None]]


@pytest.mark.parametrize("forecasts", [False, True])
def test_history_streams_limit_arrow_batch_size(
    spark, awkward_dir, tmp_path, monkeypatch, forecasts
):
    batch_size_limits = []

    def computed_spy(batch_df):
        batch_size_limits.append(
            int(batch_df.sparkSession.conf.get(ARROW_BATCH_SIZE_KEY))
        )
        return runner.computed(batch_df)

    monkeypatch.setattr(bars, "computed", computed_spy)
    job = (
        partial(bars.keep_forecasts, data_dir=awkward_dir)
        if forecasts
        else bars.keep_indicators
    )
    job(
        LandingFolder(spark, tmp_path / "landing", "daily_bars").land(
            make_history("A", [1.0])
        )
    ).finish()
    assert (
        batch_size_limits == [250]
        and spark.conf.get(ARROW_BATCH_SIZE_KEY, None) is None
    )
