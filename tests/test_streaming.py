"""Tests that streaming jobs match their batch results regardless of micro-batch boundaries, duplicates or restarts."""

import random
import shutil
from functools import partial

import pytest
from pyspark.sql import functions as F

from seriescast.plans import (
    history_sql,
    ingest_sql,
    models,
    requests,
    requests_sql,
    run_reports_sql,
)
from seriescast.sources.inputs import InputTables, read_stream
from seriescast.streaming import bars, runner, runs
from seriescast.streaming import requests as calls
from tests.support import awkward
from tests.support.compare import assert_same_rows, index_by_key, collect_rows, run_sql
from tests.support.tables import (
    timestamp_at,
    make_history,
    stopping_at,
    read_output_table,
    write_rows,
)


class LandingFolder:
    """File stream source for tests that writes one Parquet file per micro-batch."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.n_files = 0
        folder.mkdir()

    def land(self, *batches):
        for rows in batches:
            self.n_files += 1
            write_rows(self.folder / f"{self.n_files}.parquet", self.table, rows)
        return read_stream(self.spark, self.folder, self.table, files_per_batch=1)


@pytest.fixture
def interrupted(spark, tmp_path):
    """Return a function that runs a job on out-of-order, duplicated input, with one mid-batch failure and restart."""

    def run_with_restart(table, job, failing_table, after_writing=False):
        rows = awkward.tables()[table]
        source = LandingFolder(spark, tmp_path / "landing", table)
        with stopping_at(failing_table, 2, after_writing):
            job(source.land(rows[0::3], rows[1::3])).finish()
        return job(
            source.land(rows[2::3] + random.Random(0).sample(rows, len(rows) // 2))
        ).finish()

    return run_with_restart


def test_daily_bars_match_batch(interrupted, awkward_dir, out_dir):
    result = interrupted(
        "daily_bars", lambda stream: bars.keep_bars(stream, out_dir), "daily_bars"
    )
    assert_same_rows(
        result, run_sql(awkward_dir, ingest_sql.CURRENT_BARS), ignoring=["downloads"]
    )


def test_stream_writes_to_table_copied_without_checkpoint(spark, out_dir, tmp_path):
    source = LandingFolder(spark, tmp_path / "landing", "daily_bars")
    copy_dir = tmp_path / "moved"
    bars.keep_bars(source.land(make_history("A", [1.0])), out_dir).finish()
    shutil.copytree(f"{out_dir}/daily_bars", copy_dir / "daily_bars")
    new_stream = LandingFolder(spark, tmp_path / "later", "daily_bars").land(
        make_history("B", [1.0])
    )
    assert set(
        index_by_key(bars.keep_bars(new_stream, str(copy_dir)).finish(), "ticker")
    ) == {"A", "B"}


def test_file_bars_match_batch(spark, interrupted, awkward_dir, out_dir):
    result = interrupted(
        "bar_files",
        lambda stream: bars.keep_file_bars(stream, out_dir),
        "rejected_lines",
    )
    sorted_bars = sorted(
        run_sql(awkward_dir, ingest_sql.FILE_BARS),
        key=lambda bar: (bar["fetched_at"], bar["file_id"]),
    )
    assert index_by_key(result, "ticker", "bar_date") == {
        (bar["ticker"], bar["bar_date"]): bar for bar in sorted_bars
    }
    assert (
        len(
            index_by_key(
                read_output_table(spark, out_dir, "rejected_lines"),
                "file_id",
                "line_no",
            )
        )
        == 27
    )


def test_trade_bars_match_batch(spark, interrupted, awkward_dir, out_dir):
    result = interrupted(
        "trades", lambda stream: bars.keep_trade_bars(stream, out_dir), "trade_bars"
    )
    assert_same_rows(result, run_sql(awkward_dir, ingest_sql.TRADE_BARS))
    assert set(
        index_by_key(read_output_table(spark, out_dir, "rejected_trades"), "trade_id")
    ) == {7, *range(10, 17)}


def test_late_arriving_trade_updates_its_daily_bar(spark, out_dir, tmp_path):
    def make_trade(trade_id, day, price):
        return (
            trade_id,
            "A",
            timestamp_at(day * awkward.SECONDS_PER_DAY + trade_id),
            price,
            1,
        )

    source = LandingFolder(spark, tmp_path / "landing", "trades")
    for batch in [
        [make_trade(1, 0, 10.0), make_trade(2, 9, 20.0)],
        [make_trade(3, 0, 99.0), make_trade(4, 8, 30.0), make_trade(2, 9, 20.0)],
    ]:
        result = bars.keep_trade_bars(source.land(batch), out_dir).finish()
    assert sorted(
        (bar["close_px"], bar["n_trades"]) for bar in collect_rows(result)
    ) == [(20, 1), (30, 1), (99, 2)]


def test_uses_rocksdb_state_store_without_changing_session_config(spark, tmp_path):
    job = runs.keep_progress(
        LandingFolder(spark, tmp_path / "landing", "run_metrics").land(
            [("r", "val_loss", timestamp_at(), 1.0, 0)]
        )
    )
    job.finish()
    assert all(
        "rocksdbGetCount" in state.customMetrics
        for state in job.query.lastProgress.stateOperators
    )
    assert all(spark.conf.get(key, None) is None for key in runner.STATE_STORE_CONFIG)


def test_stale_download_does_not_rewrite_indicators(spark, out_dir, tmp_path):
    source = LandingFolder(spark, tmp_path / "landing", "daily_bars")
    bars.keep_indicators(
        source.land(make_history("A", [1.0, 2.0]) + make_history("B", [3.0])), out_dir
    ).finish()
    updates = make_history("A", [7.0], fetched_at=timestamp_at(-1)) + make_history(
        "B", [4.0], fetched_at=timestamp_at(1)
    )
    result = bars.keep_indicators(source.land(updates), out_dir).finish()
    assert dict(result.select("ticker", "close_px").collect()) == {"A": 2, "B": 4}
    assert spark.read.parquet(f"{out_dir}/latest_indicators").count() == 3


def test_indicators_match_batch(interrupted, awkward_dir, out_dir):
    result = interrupted(
        "daily_bars",
        lambda stream: bars.keep_indicators(stream, out_dir),
        "latest_indicators",
    )
    latest_indicators_sql = f"""
    SELECT DISTINCT ON (ticker) ticker, bar_no AS n_bars, bar_date, close_px, ret, ma20, ma50, volatility, rsi
    FROM ({history_sql.indicators_sql(ingest_sql.CURRENT_BARS)}) ORDER BY bar_date DESC
    """
    assert_same_rows(result, run_sql(awkward_dir, latest_indicators_sql))


def test_forecast_is_removed_when_stock_is_no_longer_ready(
    spark, awkward_dir, out_dir, tmp_path
):
    source = LandingFolder(spark, tmp_path / "landing", "daily_bars")

    def ingest_and_get_tickers(rows):
        return {
            row["ticker"]
            for row in collect_rows(
                bars.keep_forecasts(source.land(rows), awkward_dir, out_dir).finish()
            )
        }

    initial_tickers = ingest_and_get_tickers(awkward.tables()["daily_bars"])
    assert initial_tickers - ingest_and_get_tickers(
        make_history("ONE", [None], fetched_at=timestamp_at(1))
    ) == {"ONE"}


def test_responses_match_batch(spark, interrupted, awkward_dir, out_dir, tmp_path):
    preloaded_dir = str(tmp_path / "preloaded")
    models.preload_serving_state(spark, awkward_dir, preloaded_dir)
    job = partial(
        calls.keep_answering,
        data_dir=awkward_dir,
        out_dir=out_dir,
        preloaded_dir=preloaded_dir,
    )
    result = interrupted("api_requests", job, "answers")
    requests_df = InputTables(spark, awkward_dir)["api_requests"]
    expected = requests.answer_requests(spark, awkward_dir).join(
        requests_df, "request_id"
    )
    assert_same_rows(result, expected.select(result.columns).distinct())


@pytest.mark.parametrize(
    "after_writing",
    [False, True],
    ids=["stopped while writing", "stopped after writing"],
)
def test_request_traffic_matches_batch(
    interrupted, awkward_dir, out_dir, after_writing
):
    job = partial(calls.keep_traffic, data_dir=awkward_dir, out_dir=out_dir)
    result = interrupted("api_requests", job, "request_traffic", after_writing)
    hourly_traffic_sql = f"""
    SELECT date_trunc('hour', received_at) AS hour_start, outcome, count(DISTINCT request_id) AS n_requests,
           count(DISTINCT request_id) FILTER (horizon >= 30) AS n_low_reliability, max(horizon) AS max_horizon
    FROM ({requests_sql.CHECKED_REQUESTS}) JOIN api_requests USING (request_id) GROUP BY ALL
    """
    assert_same_rows(result, run_sql(awkward_dir, hourly_traffic_sql))


TRAINING_PROGRESS_SQL = f"""
SELECT run_id, n_steps AS n_epochs, latest.step AS last_epoch, latest.metric_value AS last_val_loss,
       min(line.metric_value) FILTER (isfinite(line.metric_value)) AS lowest_val_loss,
       bool_or(NOT isfinite(line.metric_value)) AS diverged, max(line.logged_at) AS last_seen
FROM ({run_reports_sql.LATEST_METRICS}) latest JOIN run_metrics line USING (run_id, metric_key)
WHERE metric_key = 'val_loss' GROUP BY ALL
"""


def test_training_progress_matches_batch(interrupted, awkward_dir, out_dir):
    result = interrupted(
        "run_metrics",
        lambda stream: runs.keep_progress(stream, out_dir),
        "training_progress",
    )
    assert_same_rows(result, run_sql(awkward_dir, TRAINING_PROGRESS_SQL))


def test_training_progress_recovers_from_failure_between_write_and_commit(
    spark, awkward_dir, out_dir, tmp_path
):
    rows = awkward.tables()["run_metrics"]
    source = LandingFolder(spark, tmp_path / "landing", "run_metrics")
    with stopping_at("training_progress", after_writing=True):
        runs.keep_progress(source.land(rows[::2]), out_dir).finish()
    assert_same_rows(
        runs.keep_progress(source.land(rows[1::2]), out_dir).finish(),
        run_sql(awkward_dir, TRAINING_PROGRESS_SQL),
    )


def test_served_runs_match_batch(interrupted, awkward_dir, out_dir):
    job = partial(runs.keep_served_runs, data_dir=awkward_dir, out_dir=out_dir)
    result = interrupted("run_metrics", job, "served_runs")
    best_runs_sql = f"SELECT ticker, run_id, best_val_loss FROM ({run_reports_sql.BEST_SEARCHES}) WHERE best_val_loss NOT NULL"
    assert_same_rows(
        result, run_sql(awkward_dir, best_runs_sql), ignoring=["n_candidates"]
    )
    multi_candidate_df = result.where("n_candidates > 1").select(
        "ticker", "n_candidates"
    )
    assert dict(multi_candidate_df.collect()) == {"LONG": 4, "FLAT": 2, "GAP_X": 2}


def test_running_query_replaces_served_run_when_its_loss_worsens(
    spark, awkward_dir, out_dir, tmp_path
):
    source = LandingFolder(spark, tmp_path / "landing", "run_metrics")
    job = runs.keep_served_runs(
        source.land(), awkward_dir, out_dir, every="100 milliseconds"
    )

    def log_loss_and_get_served_run(run_id, seconds, loss):
        source.land([(run_id, "best_val_loss", timestamp_at(seconds), loss, 0)])
        job.query.processAllAvailable()
        return job.result().where(F.col("ticker") == "LONG").first().run_id

    try:
        assert job.result().isEmpty()
        assert log_loss_and_get_served_run("tied-but-older", 0, 0.5) == "tied-but-older"
        assert log_loss_and_get_served_run("served-LONG", 5, 0.1) == "served-LONG"
        assert log_loss_and_get_served_run("served-LONG", 4, 0.9) == "served-LONG"
        assert log_loss_and_get_served_run("served-LONG", 6, 0.9) == "tied-but-older"
    finally:
        job.query.stop()
