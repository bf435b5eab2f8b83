"""Tests for the side outputs of batch jobs, and for idempotency across reruns and restarts."""

from collections import Counter
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from seriescast.plans import (
    datasets,
    exploration,
    history,
    history_sql,
    ingest,
    ingest_sql,
    requests,
)
from seriescast.settings import FEATURES
from tests.support import awkward, brute_force
from tests.support.brute_force import group_rows
from tests.support.compare import assert_same_rows, index_by_key, collect_rows, run_sql
from tests.support.tables import (
    timestamp_at,
    get_file_mtimes,
    read_output_table,
    write_tables,
)
from tests.support.tables import make_history as bars_with_closes


@pytest.fixture(scope="module")
def grown_dir(tmp_path_factory):
    """Write the edge-case tables plus a new bar, a corrected bar, a new stock and its experiment, and a new run."""
    tables = awkward.tables()
    tables["daily_bars"] += bars_with_closes(
        "LONG", [120.0], date(2025, 7, 21), timestamp_at(9)
    )
    tables["daily_bars"] += bars_with_closes("TWO", [77.0], fetched_at=timestamp_at(9))
    tables["stocks"].append(("ADDED", None))
    tables["experiments"].append(("777", "Forecasting/ADDED", timestamp_at(), "active"))
    tables["runs"].append(("added", "777", None, timestamp_at(), None, 1, "active"))
    tables["run_params"].append(("added", "n_trials", "5"))
    tables["run_metrics"].append(("added", "val_loss", timestamp_at(), 0.5, 0))
    return write_tables(tmp_path_factory.mktemp("grown"), **tables)


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (ingest.merge_bar_files, ["daily_bars"]),
        (history.refresh_indicator_table, ["indicators"]),
    ],
)
def test_incremental_run_matches_full_rebuild(
    spark, awkward_dir, grown_dir, tmp_path, job, tables
):
    reused_dir = str(tmp_path / "reused")
    fresh_dir = str(tmp_path / "fresh")
    job(spark, awkward_dir, reused_dir)
    assert_same_rows(
        job(spark, grown_dir, reused_dir), job(spark, grown_dir, fresh_dir)
    )
    for name in tables:
        assert_same_rows(
            read_output_table(spark, reused_dir, name),
            read_output_table(spark, fresh_dir, name),
        )


@pytest.mark.parametrize("job", [ingest.current_bars, ingest.merge_bar_files])
def test_direct_parquet_read_has_no_duplicates_after_rerun(
    spark, awkward_dir, out_dir, job
):
    for _ in range(2):
        bars_df = job(spark, awkward_dir, out_dir)
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/daily_bars"),
        bars_df,
        ignoring=["commit", "action"],
    )


def test_malformed_files_and_lines_are_quarantined_with_reason(
    spark, awkward_dir, out_dir
):
    bars = index_by_key(
        ingest.load_bar_files(spark, awkward_dir, out_dir), "file_id", "bar_date"
    )
    assert list(bars[1, date(2025, 6, 30)].values())[3:9] == [
        None,
        150.0,
        -0.1,
        99.25,
        99.0,
        7,
    ]
    rejected = collect_rows(read_output_table(spark, out_dir, "rejected_lines"))
    line_error_counts = {
        "bad_date": 4,
        "wrong_field_count": 3,
        "bad_open_px": 3,
        "bad_close_px": 4,
        "bad_volume": 4,
    }
    assert Counter(row["reason"] for row in rejected) == line_error_counts | {
        "empty": 2,
        "bad_header": 5,
        "no_data": 2,
    }
    assert {"Too many requests", "2025-02-30,1,2,3,4,5,6"} <= {
        row["text"] for row in rejected
    }


def test_invalid_trades_are_quarantined_once(spark, awkward_dir, out_dir):
    ingest.bars_from_trades(spark, awkward_dir, out_dir)
    reasons = Counter(
        row["reason"]
        for row in collect_rows(read_output_table(spark, out_dir, "rejected_trades"))
    )
    assert reasons == {"bad_price": 5, "bad_quantity": 3}


def test_bars_and_indicators_are_independent_of_file_batching(
    spark, awkward_dir, out_dir, tmp_path
):
    tables = awkward.tables()
    files = sorted(tables["bar_files"], key=lambda file: -file[0])
    for batch_no, batch in enumerate([files[::2], files[1::2], files[-3:]]):
        data_dir = write_tables(
            tmp_path / f"delivery{batch_no}",
            daily_bars=tables["daily_bars"],
            bar_files=batch,
        )
        mtimes_before = get_file_mtimes(out_dir)
        history.refresh_indicator_table(spark, data_dir, out_dir)
    assert get_file_mtimes(out_dir) == mtimes_before

    expected_bars = run_sql(awkward_dir, ingest_sql.MERGED_BARS)
    assert_same_rows(
        read_output_table(spark, out_dir, "daily_bars"),
        expected_bars,
        ignoring=["action"],
    )
    indicators_df = read_output_table(spark, out_dir, "indicators")
    recompute_sql = f"SELECT {', '.join(indicators_df.columns)} FROM ({history_sql.indicators_sql(ingest_sql.MERGED_BARS)})"
    assert_same_rows(indicators_df, run_sql(awkward_dir, recompute_sql))
    assert_same_rows(
        history.moving_averages(spark, out_dir),
        indicators_df.select("ticker", "bar_date", "ma20", "ma50"),
    )


def test_indicator_refresh_includes_files_merged_by_another_job(
    spark, out_dir, tmp_path
):
    initial_bars = [
        bar for ticker in "ABC" for bar in bars_with_closes(ticker, [1.0, 2.0])
    ]

    def write_input(ticker):
        file = (ord(ticker), ticker, timestamp_at(1), "Date,Close\n2025-06-30,3\n")
        return write_tables(
            tmp_path / ticker, daily_bars=initial_bars, bar_files=[file]
        )

    history.refresh_indicator_table(spark, write_input("A"), out_dir)
    ingest.merge_bar_files(spark, write_input("B"), out_dir)
    assert set(
        index_by_key(
            history.refresh_indicator_table(spark, write_input("C"), out_dir), "ticker"
        )
    ) == {"C"}
    latest_df = (
        read_output_table(spark, out_dir, "indicators")
        .where("bar_date = '2025-06-30'")
        .select("ticker", "ret")
    )
    assert dict(latest_df.collect()) == dict.fromkeys("ABC", 0.5)


def test_bar_files_merge_into_current_bars_table(spark, awkward_dir, out_dir):
    for _ in range(2):
        ingest.current_bars(spark, awkward_dir, out_dir)
        merged_df = ingest.merge_bar_files(spark, awkward_dir, out_dir)
        assert_same_rows(merged_df, run_sql(awkward_dir, ingest_sql.MERGED_BARS))


@pytest.mark.parametrize(
    ("job", "adjusted"),
    [
        (datasets.prepare_training_dataset, False),
        (datasets.prepare_adjusted_dataset, True),
    ],
)
def test_model_inputs_can_be_rebuilt_from_written_dataset(
    spark, awkward_dir, out_dir, job, adjusted
):
    job(spark, awkward_dir, out_dir)
    rows_by_ticker = group_rows(
        collect_rows(read_output_table(spark, out_dir, "scaled_rows")),
        "ticker",
        "row_no",
    )
    bounds = index_by_key(
        read_output_table(spark, out_dir, "bounds"), "ticker", "feature"
    )
    counts = index_by_key(
        read_output_table(spark, out_dir, "sequence_counts"), "ticker"
    )
    stocks = brute_force.sequences(awkward_dir, adjusted)
    for ticker, stock in stocks.items():
        scaled = np.array(
            [
                [row[name] for name in FEATURES.values()]
                for row in rows_by_ticker[ticker]
            ]
        )
        np.testing.assert_allclose(
            [scaled[i : i + 60] for i in range(len(stock.x))], stock.x, atol=1e-7
        )
        assert (bounds[ticker, "target"]["lo"], bounds[ticker, "target"]["span"]) == (
            stock.lo,
            stock.span,
        )
        assert list(counts[ticker].values()) == [
            ticker,
            len(stock.x),
            stock.n_train,
            len(stock.x) - stock.n_train,
        ]

    rejected = index_by_key(
        read_output_table(spark, out_dir, "rejected_stocks"), "ticker"
    )
    assert set(rejected) == set(awkward.STOCKS) - set(stocks)
    assert (rejected["SHORT"]["reason"], rejected["NOBARS"]["reason"]) == (
        "too_short",
        "no_data",
    )


def test_materialized_sequences_are_written_per_split(spark, awkward_dir, out_dir):
    datasets.lookback_sequences(spark, awkward_dir, out_dir)
    for split in ("train", "val"):
        assert collect_rows(
            read_output_table(spark, out_dir, f"{split}_sequences")
            .select("split")
            .distinct()
        ) == [{"split": split}]


def test_dataset_lookback_and_split_are_configurable(spark, awkward_dir):
    sequences_df = datasets.prepare_training_dataset(
        spark, awkward_dir, lookback=10, train_percent=70
    )
    ticker_rows = group_rows(collect_rows(sequences_df), "ticker", "seq_idx")["SHORT"]
    assert [row["split"] for row in ticker_rows] == ["train"] * 35 + ["val"] * 15
    assert {(row["bar_date"] - row["window_start"]).days for row in ticker_rows} == {10}


@pytest.mark.parametrize(
    ("period", "n_bars"), [("5d", 5), ("1mo", 31), ("5y", 118), ("max", 120)]
)
def test_price_history_handles_period_ending_on_leap_day(
    spark, awkward_dir, period, n_bars
):
    bars = collect_rows(
        history.price_history(spark, awkward_dir, period, adjusted=False, ticker="LEAP")
    )
    assert len(bars) == n_bars and {bar["high_px"] - bar["low_px"] for bar in bars} == {
        2
    }


@pytest.mark.parametrize(
    "arguments", [{"ticker": "NOBARS"}, {"period": "0y"}, {"period": "5 years"}]
)
def test_price_history_raises_on_missing_bars_or_invalid_period(
    spark, awkward_dir, arguments
):
    with pytest.raises(ValueError, match="no bars|period"):
        history.price_history(spark, awkward_dir, **arguments)


def test_rejected_requests_are_written_with_message_per_reason(
    spark, awkward_dir, out_dir
):
    validated = collect_rows(requests.validate_requests(spark, awkward_dir, out_dir))
    rejected = index_by_key(
        read_output_table(spark, out_dir, "refused_requests"), "request_id"
    )
    assert set(rejected) == {
        request["request_id"] for request in validated if request["status_code"] != 200
    }
    messages = {request["outcome"]: request["message"] for request in rejected.values()}
    assert len(set(messages.values())) == 5 and "40" in messages["too_far"]


def test_exploration_counts_nulls_on_raw_bars_and_computes_stats_on_cleaned_bars(
    spark, awkward_dir, out_dir
):
    report = collect_rows(exploration.exploration_report(spark, awkward_dir, out_dir))
    chart_rows = group_rows(report, "ticker", "bar_date")["GA=P.X"]
    null_counts = index_by_key(
        read_output_table(spark, out_dir, "null_counts"), "ticker", "column_name"
    )
    assert [
        null_counts["GA=P.X", name]["n_null"]
        for name in ("open_px", "close_px", "volume")
    ] == [5, 4, 0]
    assert (
        null_counts["EMPTY", "close_px"]["n_null"]
        == null_counts["EMPTY", "close_px"]["n_bars"]
        == 21
    )

    closes = [row["close_px"] for row in chart_rows]
    close_stats = index_by_key(
        read_output_table(spark, out_dir, "statistics"), "ticker", "column_name"
    )["GA=P.X", "close_px"]
    expected = [
        415,
        np.mean(closes),
        np.std(closes, ddof=1),
        *np.quantile(closes, [0, 0.25, 0.5, 0.75, 1]),
    ]
    assert list(close_stats.values())[2:] == pytest.approx(expected)
    bins = group_rows(
        collect_rows(read_output_table(spark, out_dir, "return_histogram")),
        "ticker",
        "bin_no",
    )["GA=P.X"]
    assert sum(row["n"] for row in bins) == 414
