"""Small input tables that cover edge cases.

All data is synthetic, including the deliberately malformed files, requests and models.
"""

import math
import random
from datetime import date, timedelta

import numpy as np

from tests.support.tables import LAST_DAY, timestamp_at, make_history, random_walk

NAN, INF = math.nan, math.inf
SECONDS_PER_DAY = 86_400

STOCKS = {
    "LONG": "Long  History Ltd ",
    "GA=P.X": 'Gaps "and" Holes',
    "GAP_X": "Clash 電機",
    "FLAT": "",
    "007": None,
    "ONE": "One Sequence",
    "TWO": "Two Sequences",
    "SHORT": "Almost Enough",
    "LEAP": "Leap Day",
    "NOBARS": "No Bars",
    "NOEXP": "No Experiment",
    "NORUN": "No Run",
    "NOMODEL": "No Model",
    "CUT": "Cut Weights",
    "NANW": "NaN Weight",
    "NULLW": "Null Weight",
    "NOW": "No Weights",
    "EIGHT": "Eight Inputs",
    "HUGE": "Huge Shape",
}


def _make_daily_bars():
    gaps = random_walk(420, 2)
    gaps[0], gaps[70], gaps[150], gaps[151], gaps[230], gaps[260] = (
        None,
        None,
        NAN,
        INF,
        0.0,
        -2.25,
    )
    halted = random_walk(100, 3) + [64.0] * 90
    bars = [
        *make_history("LONG", random_walk(300, 1)),
        *make_history("LONG", random_walk(80, 4), date(2020, 7, 20)),
        *make_history("LONG", random_walk(60, 5), date(2005, 7, 20)),
        *make_history("GA=P.X", gaps, date(2025, 6, 21)),
        *make_history("GAP_X", halted, date(2025, 6, 22)),
        *make_history("FLAT", [0.1] * 175),
        *make_history("007", [10 + i / 8 for i in range(172)] + [None]),
        *make_history("ONE", random_walk(110, 6)),
        *make_history("TWO", random_walk(111, 7)),
        *make_history("SHORT", random_walk(109, 8)),
        *make_history("LEAP", random_walk(117, 9), date(2024, 2, 29)),
        *make_history("LEAP", [5.0, 6.0, 7.0], date(2019, 3, 1)),
        *make_history("CUT", [200 - i / 8 for i in range(119)]),
        *make_history("UNLISTED", random_walk(130, 11)),
        *make_history("long", [1.0]),
        *make_history("LONG ", random_walk(14, 10)),
        *make_history("EMPTY", [None] * 21),
    ]
    corrections = [
        *make_history(
            "LONG", [3.0, 4.0, 5.0], fetched_at=timestamp_at(-SECONDS_PER_DAY)
        ),
        *make_history(
            "LONG", [101.5, 102.5], LAST_DAY - timedelta(40), timestamp_at(60)
        ),
        (
            "LONG",
            LAST_DAY - timedelta(5),
            None,
            90.0,
            95.0,
            93.0,
            None,
            None,
            timestamp_at(60),
        ),
        (
            "LONG",
            LAST_DAY - timedelta(9),
            NAN,
            -INF,
            95.0,
            93.0,
            70.0,
            5,
            timestamp_at(60),
        ),
    ]
    return bars + corrections * 3 + bars[::17]


def _make_bar_files():
    flat_header = "Date,Open,High,Low,Close,Adj Close,Volume\n"
    multilevel_header = "Price,Adj Close,Close,High,Low,Open,Volume\r\n\r\nTicker,X,X,X,X,X,X\r\nDate,,,,,,\r\n"
    bad_lines = [
        "2025-02-30,1,2,3,4,5,6",
        "2025-7-01,1,2,3,4,5,6",
        "2025-07-01 ,1,2,3,4,5,6",
        "0000-01-01,1,2,3,4,5,6",
        "2025-07-02,1,2,3,4,5",
        "2025-07-02,1,2,3,4,5,6,",
        "2025-07-02, 1,2,3,4,5,6",
        "2025-07-02,+1,2,3,4,5,6",
        "2025-07-02,1.,.5,3,4,5,6",
        "2025-07-02,1,2,3,NaN,5,6",
        "2025-07-02,1,2,3,1e999,5,6",
        "2025-07-02,1,2,3,4d,5,6",
        "2025-07-02,1,2,3,4,5,-6",
        "2025-07-02,1,2,3,4,5,6.0",
        "2025-07-02,1,2,3,4,5,1234567890123456789",
        "2025-07-02,1,2,3,４,5,6",
        "2025-06-30,1,2,3,4,5,6\r",
    ]
    duplicate_date_lines = (
        "2025-06-30,1,1,1,1,1,1\n2025-06-30,,1.5E+2,-1e-1,99.25,99,007\n"
    )
    files = [
        (
            1,
            "LONG",
            timestamp_at(SECONDS_PER_DAY),
            flat_header + duplicate_date_lines + "\n".join(bad_lines),
        ),
        (
            2,
            "LONG",
            timestamp_at(),
            multilevel_header + "2025-06-26,80,81,82,79,80,11\r\n",
        ),
        (3, "LONG", timestamp_at(), flat_header + "2025-06-26,1,2,3,88,5,6"),
        (
            4,
            "TWO",
            timestamp_at(-SECONDS_PER_DAY),
            flat_header + "2025-06-27,1,2,3,4,5,6\n",
        ),
        (
            5,
            "SHORT",
            timestamp_at(SECONDS_PER_DAY),
            "\n\nDate,Volume,Note,Close\n2025-06-28,12,x y,77\n",
        ),
        (6, "ONE", timestamp_at(SECONDS_PER_DAY), flat_header + "2025-06-27,,,,,,\n"),
        (7, "NOBARS", timestamp_at(SECONDS_PER_DAY), "Date,Close\n2025-06-30,4\n"),
        (8, "FLAT", timestamp_at(SECONDS_PER_DAY), None),
        (9, "FLAT", timestamp_at(SECONDS_PER_DAY), "\r\n\n"),
        (10, "FLAT", timestamp_at(SECONDS_PER_DAY), flat_header),
        (11, "FLAT", timestamp_at(SECONDS_PER_DAY), "Too many requests"),
        (
            12,
            "FLAT",
            timestamp_at(SECONDS_PER_DAY),
            "Date,Close,Close\n2025-06-30,1,1\n",
        ),
        (13, "FLAT", timestamp_at(SECONDS_PER_DAY), "Date,Adj Close\n2025-06-30,1\n"),
        (14, "FLAT", timestamp_at(SECONDS_PER_DAY), "Close,Date\n1,2025-06-30\n"),
        (
            15,
            "FLAT",
            timestamp_at(SECONDS_PER_DAY),
            "Price,Close\n2025-06-30,1\n2025-07-01,1\n",
        ),
        (16, "FLAT", timestamp_at(SECONDS_PER_DAY), flat_header + " \n"),
        (17, "FLAT", timestamp_at(SECONDS_PER_DAY), "Date,Close,,\n2025-06-30,1,,\n"),
    ]
    return files + files[:2]


def _make_trades():
    trades = [
        (5, "LONG", timestamp_at(10), 11.0, 1),
        (4, "LONG", timestamp_at(10), 10.0, 2),
        (1, "LONG", timestamp_at(SECONDS_PER_DAY - 0.000001), 12.0, 3),
        (2, "LONG", timestamp_at(500), 30.0, 4),
        (3, "LONG", timestamp_at(SECONDS_PER_DAY), 13.0, 5),
        (6, "long", timestamp_at(5), 1.0, 1),
        (7, "ONLYBAD", timestamp_at(5), -1.0, 1),
    ]
    invalid = [
        (None, 1),
        (NAN, 1),
        (INF, 1),
        (0.0, 1),
        (5.0, None),
        (5.0, 0),
        (5.0, -1),
    ]
    return (
        trades
        + [
            (10 + i, "LONG", timestamp_at(1), *values)
            for i, values in enumerate(invalid)
        ]
    ) * 2


def _make_weights(hidden_size, num_layers, inputs=9):
    n = (
        4 * hidden_size * (inputs + hidden_size + 2)
        + (num_layers - 1) * 4 * hidden_size * (2 * hidden_size + 2)
        + hidden_size
        + 1
    )
    return np.random.default_rng(n).uniform(-0.7, 0.7, n).tolist()


class _RunLogBuilder:
    def __init__(self):
        names = (
            "experiments",
            "runs",
            "run_params",
            "run_tags",
            "run_metrics",
            "saved_models",
        )
        self.tables = {name: [] for name in names}

    def run(
        self,
        run_id,
        experiment_id,
        start,
        *,
        end=60.5,
        status=3,
        lifecycle="active",
        tags=(),
        params=(),
        metrics=(),
    ):
        end_ts = None if end is None else timestamp_at(start + end)
        self.tables["runs"].append(
            (
                run_id,
                experiment_id,
                None,
                timestamp_at(start),
                end_ts,
                status,
                lifecycle,
            )
        )
        self.tables["run_tags"] += [
            (run_id, *entry) for entry in dict(tags).items()
        ] * 2
        self.tables["run_params"] += [
            (run_id, *entry) for entry in dict(params).items()
        ] * 2
        for key, values in dict(metrics).items():
            for step, value in enumerate(values):
                if value is not None:
                    self.line(run_id, key, start + step, value, step)

    def line(self, run_id, key, seconds, value, step=0):
        self.tables["run_metrics"] += [
            (run_id, key, timestamp_at(seconds), value, step)
        ] * 2

    def search(self, run_id, ticker, start, loss, *, params=(), **kwargs):
        best_params = {
            "best_hidden_size": " 16 ",
            "best_num_layers": "1",
            "best_lr": "1e-2",
            "best_batch_size": "20",
        }
        metrics = {
            "best_val_loss": [loss],
            "best_model_rmse": [2.0],
            "best_model_r2": [-INF],
        }
        tags = {"run_type": "parent", "ticker": ticker}
        self.run(
            run_id,
            _experiment_id(ticker),
            start,
            tags=tags,
            params=best_params | dict(params),
            metrics=metrics,
            **kwargs,
        )

    def trial(
        self, run_id, parent_run_id, start, losses, *, rmse=1.0, params=(), **kwargs
    ):
        hyperparams = {
            "hidden_size": "32",
            "num_layers": "2",
            "lr": "0.001",
            "batch_size": "16",
        } | dict(params)
        metrics = {
            "val_loss": losses,
            "train_loss": [0.5, NAN],
            "final_rmse": [rmse],
            "final_r2": [0.5],
        }
        tags = {"run_type": "trial", "parent_run_id": parent_run_id}
        self.run(
            run_id,
            _experiment_id("LONG"),
            start,
            tags=tags,
            params=hyperparams,
            metrics=metrics,
            **kwargs,
        )

    def model(
        self, run_id, hidden_size, num_layers, weights, inputs=9, path="best_model"
    ):
        self.tables["saved_models"].append(
            (run_id, path, timestamp_at(), inputs, hidden_size, num_layers, weights)
        )


def _experiment_id(ticker):
    return str(100 + list(STOCKS).index(ticker))


def _make_run_log():
    log = _RunLogBuilder()
    for ticker, name in STOCKS.items():
        experiment_name = f"Forecasting/{ticker}" + (
            f"_{name.replace(' ', '_')}" if name else ""
        )
        experiment_name = (
            experiment_name.lower() if ticker == "NOEXP" else experiment_name
        )
        lifecycle = "deleted" if ticker == "TWO" else "active"
        log.tables["experiments"].append(
            (_experiment_id(ticker), experiment_name, timestamp_at(), lifecycle)
        )

    for i, ticker in enumerate(
        [
            "LONG",
            "GA=P.X",
            "GAP_X",
            "FLAT",
            "007",
            "ONE",
            "TWO",
            "SHORT",
            "LEAP",
            "NOBARS",
        ]
    ):
        loss = {"FLAT": INF, "007": NAN, "ONE": None}.get(ticker, 0.25)
        log.search(
            f"served-{ticker}",
            ticker,
            -100 * SECONDS_PER_DAY - 1,
            loss,
            params={"n_trials": "40"},
        )
        log.model(f"served-{ticker}", 1 + i, 1 + i % 3, _make_weights(1 + i, 1 + i % 3))
    log.search("tied-but-older", "LONG", -200 * SECONDS_PER_DAY, 0.25)
    log.search("tied-with-greater-id", "LONG", -100 * SECONDS_PER_DAY - 1, 0.25)
    log.search(
        "better-but-deleted", "LONG", -SECONDS_PER_DAY, 0.01, lifecycle="deleted"
    )
    log.search("logged-again-worse", "LONG", -300 * SECONDS_PER_DAY, 0.01)
    log.line("logged-again-worse", "best_val_loss", 0, 0.75)
    log.search(
        "nan-after-infinity",
        "FLAT",
        -SECONDS_PER_DAY,
        NAN,
        params={"best_batch_size": "32.0"},
    )
    log.search(
        "missing-after-nan",
        "007",
        -SECONDS_PER_DAY,
        None,
        status=4,
        end=None,
        params={"best_lr": "1e999"},
    )
    log.search(
        "too-wide",
        "GAP_X",
        -SECONDS_PER_DAY,
        0.5,
        end=-1,
        params={"best_hidden_size": "129"},
    )

    valid_weights = _make_weights(2, 1)
    invalid_weights = {
        "CUT": valid_weights[:-1],
        "NANW": [NAN, *valid_weights[1:]],
        "NULLW": [*valid_weights[1:], None],
        "NOW": None,
    }
    for ticker, weights in invalid_weights.items():
        log.search(
            f"served-{ticker}",
            ticker,
            -SECONDS_PER_DAY,
            0.5,
            status=1,
            end=None,
            params={"n_trials": "None"},
        )
        log.model(f"served-{ticker}", 2, 1, weights)
    for ticker in ("EIGHT", "HUGE", "NOMODEL"):
        log.search(
            f"served-{ticker}",
            ticker,
            -SECONDS_PER_DAY,
            0.5,
            status=5,
            params={"n_trials": "1"},
        )
    log.model("served-EIGHT", 2, 1, _make_weights(2, 1, 8), inputs=8)
    log.model("served-HUGE", 2_000_000_000, 3, valid_weights)
    log.model("served-NOMODEL", 2, 1, valid_weights, path="model")
    log.model("model-of-nothing", 2, 1, valid_weights)

    rng = random.Random(0)
    for i in range(60):
        losses = [
            rng.choice([NAN, INF, None] + [n / 16 for n in range(1 + 8 * (i % 3), 30)])
            for _ in range(10)
        ]
        hyperparams = {
            "lr": rng.choice(["0.0005", "0.001", "None"]),
            "batch_size": rng.choice(["16", " 64", "64\n"]),
        }
        log.trial(
            f"t{i * 7 % 60:02}",
            "served-LONG",
            25 * (i // 2),
            losses,
            params=hyperparams,
            status=3 + (i % 7 == 6),
        )
    log.trial("never-finite", "served-LONG", 900, [NAN] * 7)
    log.trial("without-lines", "served-LONG", 901, [])
    for ticker in ("GAP_X", "FLAT", "EIGHT"):
        log.trial(
            f"b-first-{ticker}",
            f"served-{ticker}",
            1,
            [0.125, 0.5],
            rmse=0.0,
            params={"lr": ""},
        )
        log.trial(f"a-second-{ticker}", f"served-{ticker}", 2, [0.0625, 0.5])
    log.trial(
        "zero-score", "served-TWO", 1, [0.0], rmse=NAN, params={"num_layers": "3"}
    )
    log.trial("negative-score", "served-ONE", 1, [-1.5], params={"num_layers": "-3"})
    log.trial("orphan", "nobody", 1, [0.1])
    log.trial("of-deleted", "better-but-deleted", 1, [0.1])
    log.trial("of-a-trial", "orphan", 1, [0.1])
    log.run("no-parent-tag", "999", 1, tags={"run_type": "trial", "ticker": ""})
    log.run(
        "other-case",
        "100",
        1,
        tags={"run_type": "Parent", "ticker": "__HIVE_DEFAULT_PARTITION__"},
    )
    padded_tags = {"run_type": "parent ", "ticker": "a/b %é " * 40}
    log.run("padded", "100", 1, tags=padded_tags, metrics={"best_val_loss": [0.0]})
    log.run("bare", "100", 1)
    for value in (0.5, NAN, INF):
        log.line("unknown", "val_loss", 0, value, 3)
    for step, value in [
        (-1, 0.9),
        (4095, 0.7),
        (4096, 0.8),
        (9000, NAN),
        (20_000, 0.6),
    ]:
        log.line("unknown", "val_loss", 0, value, step)
    return log.tables


def _make_store_files():
    def make_meta_yaml(start="1751000000000", status="3", extra=""):
        return (
            f"lifecycle_stage: active\nstart_time: {start}\nstatus: {status}\n{extra}"
        )

    existing_metric_line = (
        f"{round(timestamp_at(-SECONDS_PER_DAY).timestamp() * 1000)} 0.5 0"
    )
    malformed_lines = "1 2\n1  2 3\n1 NaN 0\n12345678901234 1 0\n1 1 1234567890\n1 1 1 "
    files = {
        "9/meta.yaml": "name: old\r\nname: 'A: b'\r\ncreation_time: 5\r\nlifecycle_stage: active",
        "100/meta.yaml": "name: null\n",
        "9/served-CUT/meta.yaml": make_meta_yaml(
            extra="end_time: 1751000000999\nrun_name: 'null'\n"
        ),
        "9/served-CUT/params/n_trials": "7",
        "9/served-CUT/params/a/b": " x\n",
        "9/served-CUT/params/a": "",
        "9/served-CUT/tags/\N{GRINNING FACE}": "=",
        "9/served-CUT/tags/\N{FULLWIDTH TILDE}": "two\nlines",
        "9/served-CUT/tags/meta.yaml": make_meta_yaml(),
        "9/served-CUT/metrics/best_val_loss": f"{existing_metric_line}\n1 nan 0\r\n\r\n1 nan 0\n2 -inf -3\n3 1E-3 007\n",
        "9/served-CUT/metrics/a/b": f"{malformed_lines}\n4 inf 4\n5 5 5\r",
        "9/served-CUT/artifacts/model/meta.yaml": make_meta_yaml(),
        "100/served-CUT/meta.yaml": make_meta_yaml(status="4"),
        "100/served-CUT/params/loses_as_text": "1",
        "100/served-LONG/meta.yaml": make_meta_yaml(
            status="'1'", extra="end_time: null\nrun_name: '\n"
        ),
        "77/new/meta.yaml": make_meta_yaml(
            extra="end_time: 12345678901234\nrun_name: \n  status: 9\nstatus:8\nx_status: 7"
        ),
        "77/quoted/meta.yaml": make_meta_yaml(extra="run_name: 'it''s'"),
        "77/cut/meta.yaml": "lifecycle_stage: active\nstart_ti",
        "77/padded/meta.yaml": make_meta_yaml(start=" 1751000000000"),
        "77/gone/meta.yaml": make_meta_yaml(extra="lifecycle_stage: null\n"),
        "77/empty/meta.yaml": "",
        "77/no-meta/metrics/val_loss": "1 0.5 0\n",
        "77/no-meta/params/lr": "0.1",
        "meta.yaml": make_meta_yaml(),
        "77/notes.txt": "stray",
    }
    return [(path, timestamp_at(), body) for path, body in files.items()]


def _make_api_requests():
    horizons = [
        "1",
        "007",
        "29",
        "30",
        "40",
        "41",
        "0",
        "-0",
        "-3",
        "9" * 400,
        "0" * 400 + "5",
    ]
    malformed_horizons = [None, "", "-", "+5", " 5", "5\n", "5.0", "５"]
    calls = [("predict", "LONG", n_days) for n_days in horizons + malformed_horizons]
    tickers = [*STOCKS, None, "long", "LONG "]
    calls += [
        (endpoint, ticker, "7")
        for ticker in tickers
        for endpoint in ("predict", "visualize")
    ]
    calls += [
        ("predict", None, "x"),
        ("predict", "long", "99"),
        ("visualize", "LONG", "x"),
        ("predict", "CUT", "99"),
    ]
    calls += [
        ("stocks", None, None),
        ("stocks", "CUT", "x"),
        ("stocks", "LONG", "5"),
        ("Predict", "LONG", "5"),
    ]
    requests = [(i, timestamp_at(1799.5 * i), *call) for i, call in enumerate(calls)]
    return requests + requests[::3]


def tables():
    rows_by_table = {
        "stocks": list(STOCKS.items()),
        "daily_bars": _make_daily_bars(),
        "bar_files": _make_bar_files(),
        "trades": _make_trades(),
        "store_files": _make_store_files(),
        "api_requests": _make_api_requests(),
        **_make_run_log(),
    }
    return {
        name: random.Random(name).sample(rows, len(rows))
        for name, rows in rows_by_table.items()
    }
