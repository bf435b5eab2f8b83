"""Tests that compare each model inference job with the brute-force reference implementation."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from seriescast.plans import (
    baselines,
    evaluation,
    ingest_sql,
    models,
    models_sql,
    requests,
    requests_sql,
    run_reports_sql,
)
from tests.support import brute_force
from tests.support.brute_force import (
    batch_means,
    compute_metrics,
    ready_stocks,
    forecast_recursively,
    run_network,
)
from tests.support.compare import assert_same_rows, index_by_key, collect_rows, run_sql
from tests.support.tables import read_output_table


def assert_close(result, expected):
    assert_same_rows(result, expected, rel=2e-5, slack=2e-6)


def to_iso_dates(dates):
    return [day.isoformat() for day in dates]


def get_serving_statuses(data_dir):
    return {
        row["ticker"]: row["status"]
        for row in run_sql(data_dir, models_sql.SERVING_STATE)
    }


def test_score_sequences(spark, data_dir):
    expected = [
        {
            "ticker": s.ticker,
            "bar_date": day,
            "split": split,
            "run_id": s.run_id,
            "actual": a,
            "predicted": p,
        }
        for s in ready_stocks(data_dir)
        for split, idx in s.splits().items()
        for day, a, p in zip(s.dates[idx], s.actual[idx], s.predicted[idx])
    ]
    assert_close(evaluation.score_sequences(spark, data_dir), expected)


def test_evaluation_report_metrics(spark, data_dir, out_dir):
    expected = [
        {
            "ticker": s.ticker,
            "split": split,
            "n": len(s.actual[idx]),
            **compute_metrics(s.actual[idx], s.predicted[idx]),
        }
        for s in ready_stocks(data_dir)
        for split, idx in s.splits().items()
    ]
    assert_close(evaluation.evaluation_report(spark, data_dir, out_dir), expected)
    for row in collect_rows(read_output_table(spark, out_dir, "evaluation")):
        r2 = "n/a" if row["r2"] is None else f"{row['r2']:.6f}"
        assert row[
            "text"
        ] == "rmse {rmse:.6f}, mae {mae:.6f}, r2 {}, same sign {sign_accuracy:.2%}".format(
            r2, **row
        )


def test_batch_losses(spark, data_dir):
    expected = []
    for s in ready_stocks(data_dir):
        for split, idx in s.splits().items():
            squared_errors = (run_network(*s.network, s.x[idx]) - s.y[idx]) ** 2
            losses = batch_means(squared_errors, 32)
            for i, loss in enumerate(losses):
                batch = {
                    "ticker": s.ticker,
                    "split": split,
                    "batch_no": i,
                    "n": min(32, len(squared_errors) - 32 * i),
                }
                means = {
                    "batch_loss": loss,
                    "running_loss": np.mean(losses[: i + 1]),
                    "epoch_loss": np.mean(losses),
                }
                expected.append(batch | means)
    assert_same_rows(
        evaluation.batch_losses(spark, data_dir), expected, rel=1e-4, slack=1e-8
    )


def test_model_versus_last_close_baseline(spark, data_dir):
    expected = []
    for s in ready_stocks(data_dir):
        actual = s.actual[s.val]
        predicted = s.predicted[s.val]
        previous = s.previous[s.val]
        rmse = compute_metrics(actual, predicted)["rmse"]
        naive_rmse = compute_metrics(actual, previous)["rmse"]
        move_accuracy = compute_metrics(actual - previous, predicted - previous)[
            "sign_accuracy"
        ]
        metrics = {
            "model_rmse": rmse,
            "last_close_rmse": naive_rmse,
            "rmse_ratio": rmse / naive_rmse if naive_rmse else None,
        }
        expected.append(
            {
                "ticker": s.ticker,
                "n": len(actual),
                **metrics,
                "move_accuracy": move_accuracy,
            }
        )
    assert_close(evaluation.model_versus_last_close(spark, data_dir), expected)


def test_forecast_backtest(spark, data_dir):
    expected = []
    for s in ready_stocks(data_dir):
        actual = s.actual[s.val]
        forecasts = s.price(forecast_recursively(s.network, s.x[s.val], 40))
        for offset in range(min(40, len(actual))):
            metrics = compute_metrics(
                actual[offset:], forecasts[: len(actual) - offset, offset]
            )
            base_row = {
                "ticker": s.ticker,
                "step": offset + 1,
                "n": len(actual) - offset,
            }
            expected.append(base_row | {"rmse": metrics["rmse"], "mae": metrics["mae"]})
    assert_same_rows(
        evaluation.forecast_backtest(spark, data_dir), expected, rel=1e-4, slack=1e-5
    )


def test_forecast_outcomes_use_realized_closes(spark, data_dir):
    sorted_bars = sorted(
        run_sql(data_dir, ingest_sql.FILE_BARS),
        key=lambda bar: (bar["fetched_at"], bar["file_id"]),
    )
    closes = {(bar["ticker"], bar["bar_date"]): bar["close_px"] for bar in sorted_bars}
    expected = [
        {
            "ticker": s.ticker,
            "step": step,
            "forecast_date": day,
            "predicted": price,
            "actual": close,
        }
        | {"error": close - price, "last_close_error": close - s.actual[-1]}
        for s in ready_stocks(data_dir)
        for step, (day, price) in enumerate(zip(s.future_days, s.forecast), start=1)
        if (close := closes.get((s.ticker, day))) is not None
    ]
    outcomes = collect_rows(evaluation.forecast_outcomes(spark, data_dir))
    assert outcomes and all(
        row["error"] == row["actual"] - row["predicted"] for row in outcomes
    )
    assert_same_rows(outcomes, expected, rel=2e-5, ignoring=["error"])


def expected_forecast_document(stock, n_days):
    return {
        "ticker": stock.ticker,
        "stock_name": stock.name,
        "n_days": n_days,
        "last_actual_price": stock.actual[-1],
        "future_dates": to_iso_dates(stock.future_days[:n_days]),
        "future_predictions": stock.forecast[:n_days],
        "val_dates": to_iso_dates(stock.dates[stock.val]),
        "val_actuals": stock.actual[stock.val].tolist(),
        "val_predictions": stock.predicted[stock.val].tolist(),
    }


def expected_checked_requests(data_dir):
    query = f"SELECT DISTINCT * FROM ({requests_sql.CHECKED_REQUESTS}) JOIN api_requests USING (request_id)"
    return run_sql(data_dir, query)


def test_answer_requests(spark, data_dir):
    ready_by_ticker = {s.ticker: s for s in ready_stocks(data_dir)}
    statuses = get_serving_statuses(data_dir)
    expected = []
    for request in expected_checked_requests(data_dir):
        response = {
            name: request[name] for name in ("request_id", "outcome", "status_code")
        }
        response |= dict.fromkeys(
            ["n_points", "last_actual_price", "forecast_date", "predicted_price"]
        )
        if request["outcome"] == "accepted" and request["endpoint"] != "stocks":
            if s := ready_by_ticker.get(request["ticker"]):
                response |= {
                    "n_points": len(s.dates[s.val]),
                    "last_actual_price": s.actual[-1],
                }
                if horizon := request["horizon"]:
                    response |= {
                        "forecast_date": s.future_days[horizon - 1],
                        "predicted_price": s.forecast[horizon - 1],
                    }
            else:
                response |= {"outcome": statuses[request["ticker"]], "status_code": 500}
        expected.append(response)
    assert_close(requests.answer_requests(spark, data_dir), expected)


def test_forecast_headlines(spark, data_dir):
    request_counts = Counter(
        (request["ticker"], request["horizon"])
        for request in expected_checked_requests(data_dir)
    )
    expected = [
        {
            "ticker": s.ticker,
            "horizon": n,
            "requests": request_counts[s.ticker, n],
            "last_actual": s.actual[-1],
        }
        | {
            "last_predicted": s.forecast[n - 1],
            "reliability": "low" if n >= 30 else "ok",
        }
        for s in ready_stocks(data_dir)
        for n in range(1, 41)
        if request_counts[s.ticker, n]
    ]
    headlines = collect_rows(requests.forecast_headlines(spark, data_dir))
    for row in headlines:
        for name in ("last_actual", "last_predicted"):
            assert row.pop(f"{name}_text") in {
                f"${row[name] + epsilon:.2f}" for epsilon in (-1e-9, 1e-9)
            }
    assert_close(headlines, expected)


def test_best_model_check(spark, data_dir):
    params_by_ticker = index_by_key(
        run_sql(data_dir, run_reports_sql.LATEST_HYPERPARAMS), "ticker"
    )
    expected = []
    for model in run_sql(data_dir, models_sql.SERVED_NETWORKS):
        latest_params = params_by_ticker[model["ticker"]]
        output = None
        status = (
            latest_params["status"]
            if model["model_status"] == "ok"
            else model["model_status"]
        )
        if status == "ok":
            [output] = run_network(
                model["weights"],
                model["hidden_size"],
                model["num_layers"],
                np.full((1, 60, 9), 0.5),
            )
        expected.append(
            {
                "ticker": model["ticker"],
                "status": status,
                "model_run_id": model["run_id"],
            }
            | {
                "best_val_loss": model["best_val_loss"],
                "params_run_id": latest_params["run_id"],
                "probe_output": output,
            }
        )
    assert_close(models.best_model_check(spark, data_dir), expected)


def test_exported_models_round_trip_despite_name_collisions(
    spark, awkward_dir, out_dir
):
    for _ in range(2):
        models.export_best_models(spark, awkward_dir, out_dir)
    exported = index_by_key(
        read_output_table(spark, out_dir, "exported_models"), "ticker"
    )
    saved = index_by_key(run_sql(awkward_dir, "FROM saved_models"), "run_id")
    assert (
        exported["GA=P.X"]["model_name"]
        == exported["GAP_X"]["model_name"]
        == "GAP_X_lstm"
    )
    assert all(
        model["weights"] == saved[model["run_id"]]["weights"]
        for model in exported.values()
    )


def test_ridge_matches_regularized_least_squares_solution(spark, data_dir, out_dir):
    result = baselines.ridge_on_sequences(spark, data_dir, out_dir)
    ridge_models = index_by_key(
        read_output_table(spark, out_dir, "ridge_models"), "ticker"
    )
    expected = []
    for s in brute_force.sequences(data_dir).values():
        if s.n_train:
            design = np.column_stack([s.x.reshape(len(s.x), 540), np.ones(len(s.x))])
            augmented_design = np.vstack([design[: s.n_train], np.eye(540, 541)])
            solution = np.linalg.lstsq(
                augmented_design, np.concatenate([s.y[: s.n_train], np.zeros(540)])
            )[0]
            model = ridge_models[s.ticker]
            np.testing.assert_allclose(
                [*model["weights"], model["intercept"]], solution, atol=1e-9
            )
            points = zip(
                s.dates[s.val], s.actual[s.val], s.price(design[s.val] @ solution)
            )
            expected += [
                {"ticker": s.ticker, "bar_date": day, "actual": a, "predicted": p}
                for day, a, p in points
            ]
    assert_same_rows(result, expected, rel=1e-8)
