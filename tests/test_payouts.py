"""Tests that adjusted closes from different downloads are restated to a common payout adjustment basis."""

import math
from collections import defaultdict
from datetime import date

from seriescast.plans import ingest, ingest_sql
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.tables import timestamp_at, get_file_mtimes, write_tables


def make_download_rows(seconds, *daily_prices):
    return [
        (
            "A",
            date(2025, 6, day),
            1.0,
            1.0,
            1.0,
            close,
            adj_close,
            1,
            timestamp_at(seconds),
        )
        for day, close, adj_close in daily_prices
    ]


def test_older_download_is_adjusted_for_later_payout(spark, tmp_path, out_dir):
    bars = [
        *make_download_rows(0, (1, 8.0, 8.0)),
        *make_download_rows(1, (2, 8.0, 4.0), (3, 8.0, 8.0), (5, 8.0, 8.0)) * 2,
        *make_download_rows(
            2, (3, 8.0, 2.0), (4, 0.0, 1.0), (5, 8.0, 4.0), (6, 8.0, 8.0)
        ),
        *make_download_rows(3, (6, math.nan, 8.0)),
    ]
    data_dir = write_tables(tmp_path, daily_bars=bars)
    rows = collect_rows(
        ingest.align_payout_basis(spark, data_dir, out_dir).orderBy("bar_date")
    )
    assert [row["factor"] for row in rows] == [0.125, 0.125, 0.25, None, 0.5, 1.0]
    assert [row["restated_close"] for row in rows] == [1.0, 1.0, 2.0, None, 4.0, None]
    assert [row["unlinked"] for row in rows] == [True] + [False] * 5

    mtimes_before = get_file_mtimes(out_dir)
    ingest.align_payout_basis(spark, data_dir, out_dir)
    assert get_file_mtimes(out_dir) == mtimes_before


def test_adjustment_factors_match_backward_pass_reference(spark, data_dir):
    ratios = defaultdict(dict)
    for row in run_sql(data_dir, "FROM daily_bars"):
        if all(
            row[name] is not None and 0 < row[name] < math.inf
            for name in ("close_px", "adj_close")
        ):
            ratios[row["ticker"], row["bar_date"]][row["fetched_at"]] = (
                row["adj_close"] / row["close_px"]
            )

    expected, next_day_by_ticker = [], {}
    for bar in sorted(
        run_sql(data_dir, ingest_sql.CURRENT_BARS),
        key=lambda bar: bar["bar_date"],
        reverse=True,
    ):
        ticker = bar["ticker"]
        close = bar["close_px"]
        factor = None
        unlinked = False
        if day_ratios := ratios[ticker, bar["bar_date"]]:
            factor, next_ratios = next_day_by_ticker.get(
                ticker, (day_ratios[max(day_ratios)], None)
            )
            if next_ratios and (
                common_fetch_times := day_ratios.keys() & next_ratios.keys()
            ):
                factor *= (
                    day_ratios[max(common_fetch_times)]
                    / next_ratios[max(common_fetch_times)]
                )
            elif next_ratios:
                unlinked = True
            next_day_by_ticker[ticker] = factor, day_ratios
        restated_close = None if None in (close, factor) else close * factor
        base_row = {
            name: bar[name] for name in ("ticker", "bar_date", "close_px", "adj_close")
        }
        expected.append(
            base_row
            | {"factor": factor, "restated_close": restated_close, "unlinked": unlinked}
        )
    assert_same_rows(ingest.align_payout_basis(spark, data_dir), expected)
