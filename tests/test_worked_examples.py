"""Tests that compare reports on a small synthetic run log with hand-computed results."""

from datetime import date

import pytest

from seriescast.plans import evaluation, search_reports
from tests.support.compare import collect_rows
from tests.support.tables import timestamp_at, make_history, write_tables

SECONDS_PER_DAY = 86_400

# Maps run ID to (experiment ID, parent run ID, start offset in seconds, status, params, metric values by step).
RUNS = {
    "old": (
        *("1", None, -10 * SECONDS_PER_DAY, 3),
        {
            "n_trials": "3",
            "best_hidden_size": "16",
            "best_num_layers": "1",
            "best_lr": "0.01",
            "best_batch_size": "32",
        },
        {"best_val_loss": [0.25], "best_model_rmse": [3.0], "best_model_r2": [0.5]},
    ),
    "early-low": (
        "1",
        "old",
        1,
        3,
        (32, 2, 0.0005, 16),
        {"val_loss": [1.0, 0.125, 0.5]},
    ),
    "steady": (
        "1",
        "old",
        2,
        3,
        (16, 1, 0.01, 32),
        {"val_loss": [1.0, 0.5, 0.25], "final_rmse": [2.0]},
    ),
    "poor": ("1", "old", 3, 3, (64, 1, 0.001, 32), {"val_loss": [2.0, 1.0]}),
    "stopped": ("1", "old", 4, 4, (16, 3, 0.01, 64), {"val_loss": [0.0625]}),
    "new": (
        "1",
        None,
        0,
        1,
        {"n_trials": "20", "best_hidden_size": "8", "best_lr": "None"},
        {},
    ),
    "broken": ("2", None, 0, 4, {"n_trials": "4"}, {}),
    "only": ("2", "broken", 1, 3, (32, 2, 0.0001, 16), {"val_loss": [4.0, 2.0]}),
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    runs = []
    params = []
    metrics = []
    tags = [("old", "best_trial_number", "0")]
    for run_id, (
        experiment_id,
        parent_id,
        start_offset,
        status,
        hyperparams,
        curves,
    ) in RUNS.items():
        runs.append(
            (
                run_id,
                experiment_id,
                None,
                timestamp_at(start_offset),
                None,
                status,
                "active",
            )
        )
        tags.append((run_id, "run_type", "trial" if parent_id else "parent"))
        tags += [(run_id, "parent_run_id", parent_id)] if parent_id else []
        param_items = (
            zip(("hidden_size", "num_layers", "lr", "batch_size"), hyperparams)
            if parent_id
            else hyperparams.items()
        )
        params += [(run_id, key, str(value)) for key, value in param_items]
        metrics += [
            (run_id, key, timestamp_at(step), value, step)
            for key in curves
            for step, value in enumerate(curves[key])
        ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        stocks=[("A", None), ("B", None), ("C", None)],
        experiments=[
            ("1", "Forecasting/A", timestamp_at(), "active"),
            ("2", "Forecasting/B", timestamp_at(), "active"),
        ],
        daily_bars=make_history("A", [*map(float, range(1, 98)), 60.0, 70.0, 7.0]),
        runs=runs,
        run_params=params,
        run_tags=tags,
        run_metrics=metrics,
    )
    return lambda job: sorted(
        tuple(row.values()) for row in collect_rows(job(spark, data_dir))
    )


def test_trial_with_early_minimum_loss_ranks_first_only_by_best_epoch(report):
    assert report(search_reports.best_epoch_ranking) == [
        ("broken", "only", 2.0, "only", 1, 2.0, False),
        ("old", "steady", 0.25, "early-low", 1, 0.125, True),
    ]


def test_refit_gap_flags_50_percent_higher_rmse(report):
    assert report(search_reports.refit_gap) == [
        ("old", "steady", 2.0, 3.0, None, 0.5, 1.5, True)
    ]


def test_hyperparams_are_compared_by_loss_ratio_to_best_trial(report):
    assert report(search_reports.setting_effects) == [
        (1, 32, "high", 2, 1, 2.5),
        (2, 16, "low", 2, 1, 1.5),
    ]


def test_search_audit_detects_incorrect_best_trial_number(report):
    assert report(search_reports.search_claims_audit) == [
        ("old", None, 0, 1, 0.25, 0.25, False, True, True)
    ]


def test_scaler_drift_counts_new_closes_outside_training_range(report):
    assert report(evaluation.scaler_drift) == [
        ("A", "old", date(2025, 6, 18), 50.0, 90.0, 7.0, 97.0, 10, 8)
    ]
