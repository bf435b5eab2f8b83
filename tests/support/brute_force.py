"""Brute-force reference implementation of the model results, in double precision with fully materialized windows."""

import math
import statistics
from collections import defaultdict
from dataclasses import dataclass
from datetime import timedelta
from functools import cache, cached_property

import numpy as np

from seriescast.plans import datasets_sql, models_sql
from seriescast.settings import FEATURES
from tests.support.compare import index_by_key, run_sql


def _sigmoid(z):
    return 1 / (1 + np.exp(-z))


def run_network(weights, hidden_size, num_layers, windows):
    """Run the LSTM forward pass on windows shaped (sequence, time, feature), using weights in the stored layout."""
    remaining_weights = np.asarray(weights, np.float64)
    layer_input = np.asarray(windows, np.float64)
    for _ in range(num_layers):
        offsets = np.cumsum([layer_input.shape[2], hidden_size, 1, 1]) * 4 * hidden_size
        w_ih, w_hh, b_ih, b_hh, remaining_weights = np.split(remaining_weights, offsets)
        h = c = np.zeros((len(layer_input), hidden_size))
        hidden_states = []
        for x in layer_input.swapaxes(0, 1):
            z = (
                x @ w_ih.reshape(4 * hidden_size, -1).T
                + b_ih
                + h @ w_hh.reshape(4 * hidden_size, -1).T
                + b_hh
            )
            i, f, g, o = np.split(z, 4, axis=1)
            c = _sigmoid(f) * c + _sigmoid(i) * np.tanh(g)
            h = _sigmoid(o) * np.tanh(c)
            hidden_states.append(h)
        layer_input = np.stack(hidden_states, axis=1)
    return layer_input[:, -1] @ remaining_weights[:-1] + remaining_weights[-1]


def forecast_recursively(network, windows, steps):
    """Return forecasts shaped (sequence, step), feeding each prediction back as input to the next step."""
    outputs = []
    for _ in range(steps):
        outputs.append(run_network(*network, windows))
        windows = np.concatenate([windows[:, 1:], windows[:, -1:]], axis=1)
        windows[:, -1, 0] = outputs[-1]
    return np.stack(outputs, axis=1)


def compute_metrics(actual, predicted):
    errors = actual - predicted
    mse = float(np.mean(errors**2))
    if len(actual) == 1:
        r2 = None
    elif len(set(actual)) == 1:
        r2 = float(mse == 0)
    else:
        r2 = float(1 - np.sum(errors**2) / np.sum((actual - actual.mean()) ** 2))
    sign_accuracy = float(np.mean(np.sign(actual) == np.sign(predicted)))
    return {
        "mse": mse,
        "rmse": mse**0.5,
        "mae": float(np.mean(abs(errors))),
        "r2": r2,
        "sign_accuracy": sign_accuracy,
    }


def batch_means(values, batch_size):
    return [
        float(np.mean(values[i : i + batch_size]))
        for i in range(0, len(values), batch_size)
    ]


def group_rows(rows, key, order_by):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[order_by]):
        groups[row[key]].append(row)
    return groups


def find_pruning_epoch(curve, peer_curves):
    """Return the epoch at which median pruning stops a trial, or None. Each curve is a dict of epoch to loss."""
    for epoch in sorted(curve) if len(peer_curves) >= 5 else []:
        losses_so_far = [
            loss
            for step, loss in curve.items()
            if step <= epoch and math.isfinite(loss)
        ]
        peer_losses = [
            peer[epoch]
            for peer in peer_curves
            if math.isfinite(peer.get(epoch, math.nan))
        ]
        if epoch >= 5 and (
            not losses_so_far
            or (peer_losses and min(losses_so_far) > statistics.median(peer_losses))
        ):
            return epoch
    return None


@dataclass
class ReferenceStock:
    """A stock's materialized sequences, with its target scaling parameters and optional model."""

    ticker: str
    x: np.ndarray
    actual: np.ndarray
    previous: np.ndarray
    dates: list
    lo: float
    span: float
    name: str | None = None
    run_id: str | None = None
    network: tuple | None = None

    @property
    def y(self):
        return (
            ((self.actual - self.lo) / self.span).astype(np.float32).astype(np.float64)
        )

    @property
    def n_train(self):
        return 9 * len(self.x) // 10

    @property
    def val(self):
        return slice(self.n_train, None)

    def splits(self):
        return ({"train": slice(self.n_train)} if self.n_train else {}) | {
            "val": self.val
        }

    def price(self, outputs):
        return outputs * self.span + self.lo

    @cached_property
    def predicted(self):
        return self.price(run_network(*self.network, self.x))

    @cached_property
    def forecast(self):
        return self.price(forecast_recursively(self.network, self.x[-1:], 40))[
            0
        ].tolist()

    @cached_property
    def future_days(self):
        days = [self.dates[-1] + timedelta(n) for n in range(1, 70)]
        return [day for day in days if day.weekday() < 5][:40]


@cache
def sequences(data_dir, adjusted=False):
    """Return a ReferenceStock for each listed stock with at least one sequence, keyed by ticker."""
    sql, label_col = (
        (datasets_sql.ADJUSTED_FEATURE_ROWS, "target")
        if adjusted
        else (datasets_sql.FEATURE_ROWS, "close_px")
    )
    listed_stocks = index_by_key(run_sql(data_dir, "FROM stocks"), "ticker")
    stocks = {}
    for ticker, rows in group_rows(
        run_sql(data_dir, sql), "ticker", "bar_date"
    ).items():
        if ticker in listed_stocks and len(rows) > 60:
            values = np.array(
                [[row[name] for name in (*FEATURES, label_col)] for row in rows],
                np.float64,
            )
            lo = values.min(axis=0)
            span = np.where(np.ptp(values, axis=0) == 0, 1, np.ptp(values, axis=0))
            scaled = ((values - lo) / span).astype(np.float32).astype(np.float64)
            x = np.stack([scaled[i - 60 : i, :9] for i in range(60, len(rows))])
            dates, name = [row["bar_date"] for row in rows[60:]], listed_stocks[ticker][
                "stock_name"
            ]
            stocks[ticker] = ReferenceStock(
                ticker, x, values[60:, 9], values[59:-1, 0], dates, lo[9], span[9], name
            )
    return stocks


@cache
def ready_stocks(data_dir):
    stocks = []
    for model in run_sql(data_dir, models_sql.SERVED_NETWORKS):
        if model["model_status"] == "ok" and (
            stock := sequences(data_dir).get(model["ticker"])
        ):
            stock.run_id, stock.network = model["run_id"], (
                model["weights"],
                model["hidden_size"],
                model["num_layers"],
            )
            stocks.append(stock)
    assert stocks
    return stocks
