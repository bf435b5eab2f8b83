"""Typed views of the run log: experiments, runs, and their params, tags and metrics.

A *search* is an active run tagged 'parent'. Its *trials* are the active runs tagged 'trial' that reference it. The best
or latest run is selected by aggregation rather than sorting, so skewed experiments and searches are reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriescast.execution import materialize, union_all
from seriescast.functions.naming import experiment_name
from seriescast.functions.numbers import (
    all_not_null,
    is_finite,
    parse_float,
    parse_integer,
)
from seriescast.operators.skew import (
    first_row_per_key,
    join_on_nullable_key,
    salted_join,
    with_row_number,
)
from seriescast.settings import FINISHED, HYPERPARAM_NAMES
from seriescast.sources.inputs import InputTables
from seriescast.sources.schemas import get_column_names

Keys = Sequence[str]

BEST_SETTINGS = {f"best_{name}": name for name in HYPERPARAM_NAMES}
REFIT_METRICS = (
    "best_val_loss",
    "best_model_mse",
    "best_model_rmse",
    "best_model_mae",
    "best_model_r2",
)


def latest_metric_point(condition: Column | None = None) -> Column:
    """Select the metric point with the greatest step, then time, then value. Spark orders NaN above other values."""
    point = F.struct("step", "logged_at", "metric_value")
    return F.max(point if condition is None else F.when(condition, point))


def _filter_entries(tables: InputTables, kind: str, keys: Keys) -> DataFrame:
    return tables[f"run_{kind}s"].where(F.col(f"{kind}_key").isin(*keys))


def _aggregate_entry_value(kind: str, key: str) -> Column:
    """Build the aggregate for a tag's string value, a param's numeric value or a metric's latest value."""
    matches_key = F.col(f"{kind}_key") == key
    if kind == "metric":
        return latest_metric_point(matches_key)["metric_value"]
    raw_value = F.max(F.when(matches_key, F.col(f"{kind}_value")))
    if kind == "tag":
        return raw_value
    return (
        parse_float(raw_value) if key in ("lr", "best_lr") else parse_integer(raw_value)
    )


def pivot_runs(
    tables: InputTables, tags: Keys = (), params: Keys = (), metrics: Keys = ()
) -> DataFrame:
    """Pivot the given tags, params and metrics into one row per run; missing or unparseable values are null.

    Entries can be duplicated and skewed towards one run, so the tables are unioned and aggregated instead of joined.
    """
    dfs = [tables["runs"]]
    aggs = [
        F.max(name).alias(name) for name in get_column_names("runs") if name != "run_id"
    ]
    for kind, keys in (("tag", tags), ("param", params), ("metric", metrics)):
        if keys:
            dfs.append(_filter_entries(tables, kind, keys))
            aggs += [_aggregate_entry_value(kind, key).alias(key) for key in keys]
    return union_all(dfs).groupBy("run_id").agg(*aggs).where(F.isnotnull("lifecycle"))


def get_epoch_metrics(tables: InputTables, *keys: str) -> DataFrame:
    """Return one row per run and epoch with the latest logged value of each given metric."""
    by_epoch = _filter_entries(tables, "metric", keys).groupBy(
        "run_id", F.col("step").alias("epoch")
    )
    return by_epoch.agg(
        *[_aggregate_entry_value("metric", key).alias(key) for key in keys]
    )


def with_experiment(
    stocks: DataFrame, experiments: DataFrame, prefix: str
) -> DataFrame:
    """Add each stock's prefixed experiment name, and the experiment ID if it exists."""
    ids_by_name = experiments.groupBy("experiment_name").agg(
        F.min("experiment_id").alias("experiment_id")
    )
    return stocks.withColumn("experiment_name", experiment_name(prefix)).join(
        ids_by_name, "experiment_name", "left"
    )


def with_registration(
    stocks: DataFrame, experiments: DataFrame, prefix: str
) -> DataFrame:
    """Return each stock with its existing experiment, or with a generated ID for a new one.

    A new ID is 120 bits of the name's hash, in decimal digits. It needs no counter, so it is stable across retries.
    If it collides with the ID of a renamed experiment, a checksum of the existing IDs is added to the hash input.
    """

    def generate_id(*parts: Column | str) -> Column:
        digest = F.sha2(F.concat_ws("/", *parts), 256)
        return F.concat(
            F.lit("1"),
            *[
                F.lpad(F.conv(F.substring(digest, pos, 15), 16, 10), 19, "0")
                for pos in (1, 16)
            ],
        )

    ids_checksum = experiments.agg(
        F.bit_xor(F.xxhash64("experiment_id")).cast("string")
    ).scalar()
    used_ids = experiments.selectExpr("experiment_id AS taken_id").distinct()
    existing_id = F.col("experiment_id")
    stock_experiments = with_experiment(stocks, experiments, prefix)
    stock_experiments = stock_experiments.join(
        used_ids, F.col("taken_id") == generate_id("experiment_name"), "left"
    )
    new_id = generate_id(
        F.when(F.isnotnull("taken_id"), ids_checksum), "experiment_name"
    )
    return stock_experiments.select(
        "ticker",
        "experiment_name",
        F.when(existing_id.isNull(), "created").otherwise("existing").alias("action"),
        existing_id.alias("existing_id"),
        F.coalesce(existing_id, new_id).alias("experiment_id"),
    )


def get_searches(
    tables: InputTables, tags: Keys = (), params: Keys = (), metrics: Keys = ()
) -> DataFrame:
    """Return the searches with the given tags, params and metrics as columns."""
    return pivot_runs(tables, ["run_type", *tags], params, metrics).where(
        "lifecycle = 'active' AND run_type = 'parent'"
    )


def order_by_newest() -> list[Column | str]:
    """Return sort keys that order runs by start time descending, then run ID ascending."""
    return [-F.unix_micros("start_ts"), "run_id"]


def order_by_lowest_loss() -> list[Column | str]:
    """Return sort keys that order searches by loss ascending, then NaN, then null. Ties go to the newest."""
    return [F.isnull("best_val_loss"), "best_val_loss", *order_by_newest()]


def select_first_run_per_stock(
    tables: InputTables, candidates: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each listed stock with its experiment's top-ranked candidate, or a ``status`` saying why there is none.

    The candidate's own status is renamed to ``run_status``.
    """
    top_runs = first_row_per_key(
        candidates, "experiment_id", order_by
    ).withColumnRenamed("status", "run_status")
    status = F.when(F.isnull("experiment_id"), "no_experiment").when(
        F.isnull("run_id"), "no_parent_run"
    )
    stocks = with_experiment(tables["stocks"], tables["experiments"], tables.prefix)
    return join_on_nullable_key(stocks, top_runs, "experiment_id").withColumn(
        "status", status.otherwise("ok")
    )


def get_best_searches(tables: InputTables) -> DataFrame:
    """Return each listed stock with the search that logged its lowest loss."""
    candidates = get_searches(tables, metrics=["best_val_loss"]).select(
        "experiment_id", "run_id", "start_ts", "best_val_loss"
    )
    return select_first_run_per_stock(tables, candidates, order_by_lowest_loss())


def get_latest_settings(tables: InputTables) -> DataFrame:
    """Return each listed stock with the best hyperparameters and refit metrics from its latest search."""
    candidates = get_searches(
        tables, params=list(BEST_SETTINGS), metrics=REFIT_METRICS
    ).withColumnsRenamed(BEST_SETTINGS)
    has_invalid_params = (F.col("status") == "ok") & ~all_not_null(HYPERPARAM_NAMES)
    status = (
        F.when(has_invalid_params, "bad_params")
        .otherwise(F.col("status"))
        .alias("status")
    )
    latest_searches = select_first_run_per_stock(tables, candidates, order_by_newest())
    return latest_searches.select(
        "ticker", status, "run_id", *HYPERPARAM_NAMES, *REFIT_METRICS
    )


def get_trial_runs(
    tables: InputTables, params: Keys = (), metrics: Keys = ()
) -> DataFrame:
    """Return the active runs tagged as trials that reference a parent, whether or not the parent is a search."""
    runs = pivot_runs(tables, ["run_type", "parent_run_id"], params, metrics)
    trials = runs.where(
        "lifecycle = 'active' AND run_type = 'trial' AND parent_run_id IS NOT NULL"
    )
    return trials.select(
        "run_id", "parent_run_id", "start_ts", "status", *params, *metrics
    )


def get_scored_trials(
    tables: InputTables, params: Keys = (), metrics: Keys = ()
) -> DataFrame:
    """Return trial runs with their ``score`` (the last epoch's validation loss) and a ``complete`` flag."""
    is_complete = ((F.col("status") == FINISHED) & is_finite("score")).eqNullSafe(True)
    scored_trials = get_trial_runs(
        tables, params, ["val_loss", *metrics]
    ).withColumnRenamed("val_loss", "score")
    return scored_trials.withColumn("complete", is_complete)


def get_parent_links(tables: InputTables) -> DataFrame:
    """Return one row per ``parent_run_id`` tag, which is the cheapest source of trial counts per parent."""
    return _filter_entries(tables, "tag", ["parent_run_id"]).selectExpr(
        "tag_value AS parent_run_id"
    )


def get_search_ids(tables: InputTables) -> DataFrame:
    """Return the search run IDs as ``parent_run_id``, the join key used by trials."""
    return get_searches(tables).selectExpr("run_id AS parent_run_id")


def get_ordered_trials(tables: InputTables, params: Keys = ()) -> DataFrame:
    """Join scored trials to their search's status and ticker, and number them by start time in ``trial_order``."""
    parents = get_searches(tables, tags=["ticker"]).selectExpr(
        "run_id AS parent_run_id", "status AS parent_status", "ticker"
    )
    scored_trials = get_scored_trials(tables, params)
    trials = salted_join(
        scored_trials,
        parents,
        "parent_run_id",
        ["run_id"],
        "inner",
        counted_in=get_parent_links(tables),
    )
    return with_row_number(
        trials, "trial_order", ["parent_run_id"], ["start_ts", "run_id"]
    )


def get_stock_runs(tables: InputTables) -> DataFrame:
    """Return ``ticker`` and ``run_id`` for the searches in each listed stock's experiment and for their trials."""
    stocks = with_experiment(
        tables["stocks"], tables["experiments"], tables.prefix
    ).select("ticker", "experiment_id")
    stock_searches = salted_join(
        get_searches(tables),
        stocks,
        "experiment_id",
        ["run_id"],
        "inner",
        counted_in=tables["runs"],
    )
    parents = materialize(stock_searches.select("ticker", "run_id"))
    parent_tickers = parents.withColumnRenamed("run_id", "parent_run_id")
    trials = salted_join(
        get_trial_runs(tables),
        parent_tickers,
        "parent_run_id",
        ["run_id"],
        "inner",
        counted_in=get_parent_links(tables),
    )
    return parents.union(trials.select("ticker", "run_id"))


def get_best_trials(scored_trials: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each parent's lowest-scoring complete trial (earliest on ties) and its count of complete trials."""
    order_by = ["score", "start_ts", "run_id"]
    return first_row_per_key(
        scored_trials.where("complete"),
        "parent_run_id",
        order_by,
        F.count("*").alias("n_complete"),
        *extra_aggs,
    )
