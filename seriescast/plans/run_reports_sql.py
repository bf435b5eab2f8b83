"""DuckDB SQL equivalents of the ``run_reports`` outputs. The correlated subqueries expect a run aliased as ``r``."""

from seriescast.plans.ingest_sql import NUMBER_PATTERN

LATEST_METRICS = """
SELECT run_id, metric_key, metric_value, step, logged_at,
       count(DISTINCT step) OVER (PARTITION BY run_id, metric_key) AS n_steps
FROM run_metrics
QUALIFY row_number() OVER (PARTITION BY run_id, metric_key ORDER BY step DESC, logged_at DESC, metric_value DESC) = 1
"""


def tag_sql(key: str) -> str:
    """Return a scalar subquery for the value of a run tag."""
    return f"(SELECT any_value(tag_value) FROM run_tags WHERE run_id = r.run_id AND tag_key = '{key}')"


def param(key: str) -> str:
    """Return a scalar subquery for a run parameter, cast to a number."""
    pattern, data_type = (
        (NUMBER_PATTERN, "DOUBLE") if key.endswith("lr") else ("-?[0-9]{1,9}", "INT")
    )
    return f"""(
        SELECT any_value(try_cast(param_value AS {data_type})) FROM run_params
        WHERE run_id = r.run_id AND param_key = '{key}' AND regexp_full_match(param_value, ' *{pattern} *')
          AND isfinite(try_cast(param_value AS DOUBLE))
    )"""


def metric_sql(key: str, run_id: str = "r.run_id") -> str:
    """Return a scalar subquery for the latest value of a run metric."""
    return f"(SELECT metric_value FROM ({LATEST_METRICS}) WHERE run_id = {run_id} AND metric_key = '{key}')"


def hyperparams_sql(prefix: str = "") -> str:
    """Return a select list with the run's four hyperparameters."""
    return ", ".join(
        f"{param(prefix + key)} AS {key}"
        for key in ("hidden_size", "num_layers", "lr", "batch_size")
    )


def _metric_columns_sql(*keys: str) -> str:
    return ", ".join(f"{metric_sql(key)} AS {key}" for key in keys)


_DURATION = (
    "if(end_ts >= start_ts, (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6, NULL)"
)

SEARCHES = (
    f"FROM runs r WHERE lifecycle = 'active' AND {tag_sql('run_type')} = 'parent'"
)

TRIAL_RUNS = f"""
FROM (SELECT *, {tag_sql("parent_run_id")} AS parent_run_id, {tag_sql("run_type")} AS run_type FROM runs r)
WHERE lifecycle = 'active' AND run_type = 'trial' AND parent_run_id IN (SELECT run_id FROM ({SEARCHES}))
"""

STOCK_EXPERIMENTS = """
SELECT ticker, stock_name, name AS experiment_name,
       (SELECT min(experiment_id) FROM experiments WHERE experiments.experiment_name = name) AS experiment_id
FROM (
    SELECT *, 'Forecasting/' || ticker || if(stock_name <> '', '_' || replace(stock_name, ' ', '_'), '') AS name
    FROM stocks
)
"""

STOCK_SEARCHES = f"""
SELECT ticker, stock_name, experiment_id, r.run_id, start_ts, r.status AS run_status,
       {metric_sql("best_val_loss")} AS best_val_loss,
       CASE WHEN experiment_id IS NULL THEN 'no_experiment' WHEN r.run_id IS NULL THEN 'no_parent_run' ELSE 'ok' END
           AS found
FROM ({STOCK_EXPERIMENTS}) LEFT JOIN ({SEARCHES}) r USING (experiment_id)
"""

WIDE_RUNS = f"""
SELECT run_id, experiment_name, status, r.lifecycle, {tag_sql("run_type")} AS run_type, {tag_sql("ticker")} AS ticker,
       {tag_sql("parent_run_id")} AS parent_run_id, {_DURATION} AS duration_s,
       {", ".join(f"{param(key)} AS {key}" for key in ("hidden_size", "num_layers", "batch_size", "n_trials", "lr"))},
       {_metric_columns_sql("train_loss", "val_loss", "final_rmse", "final_r2")},
       {_metric_columns_sql("best_val_loss", "best_model_rmse", "best_model_r2")}
FROM runs r LEFT JOIN experiments USING (experiment_id)
"""

BEST_SEARCHES = f"""
SELECT ticker, found AS status, experiment_id, run_id, best_val_loss FROM ({STOCK_SEARCHES})
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY best_val_loss NULLS LAST, start_ts DESC, run_id) = 1
"""

LATEST_HYPERPARAMS = f"""
SELECT ticker,
       if(found = 'ok' AND lr + hidden_size + num_layers + batch_size IS NULL, 'bad_params', found) AS status,
       * EXCLUDE (ticker, found)
FROM (
    SELECT ticker, found, run_id, {hyperparams_sql("best_")}, best_val_loss,
           {_metric_columns_sql("best_model_mse", "best_model_rmse", "best_model_mae", "best_model_r2")}
    FROM (FROM ({STOCK_SEARCHES}) QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY start_ts DESC, run_id) = 1) r
)
"""

SEARCH_PLAN = f"""
SELECT *, if(action = 'done', 0, greatest(trials_planned - trials_finished, 0)) AS trials_left
FROM (
    SELECT ticker, CASE WHEN run_status = 3 THEN 'done' WHEN run_id IS NULL THEN 'start' ELSE 'resume' END AS action,
           run_id, coalesce({param("n_trials")}, 5) AS trials_planned,
           (SELECT count(*) FROM ({TRIAL_RUNS}) WHERE parent_run_id = r.run_id AND status = 3) AS trials_finished
    FROM (
        FROM ({STOCK_SEARCHES})
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY run_status = 3 DESC, start_ts DESC, run_id) = 1
    ) r
)
"""

LOSS_CURVES = """
SELECT *, min(if(isfinite(val_loss), val_loss, NULL)) OVER (PARTITION BY run_id ORDER BY epoch) AS best_val_so_far
FROM (
    SELECT run_id, step AS epoch,
           last(metric_value ORDER BY logged_at, metric_value) FILTER (metric_key = 'train_loss') AS train_loss,
           last(metric_value ORDER BY logged_at, metric_value) FILTER (metric_key = 'val_loss') AS val_loss
    FROM run_metrics WHERE metric_key IN ('train_loss', 'val_loss') GROUP BY ALL
)
"""

EXPERIMENT_OVERVIEW = f"""
SELECT experiment_id, experiment_name, e.lifecycle, count(run_id) AS n_runs,
       count(*) FILTER (status = 1) AS n_running, count(*) FILTER (status = 3) AS n_finished,
       count(*) FILTER (status IN (4, 5)) AS n_stopped, count(*) FILTER (is_search) AS n_searches,
       sum({_DURATION}) FILTER (is_search) AS total_search_s, max({_DURATION}) FILTER (is_search) AS longest_search_s,
       max(start_ts) AS last_start
FROM experiments e
LEFT JOIN (SELECT *, {tag_sql("run_type")} = 'parent' AS is_search FROM runs r WHERE lifecycle = 'active')
    USING (experiment_id)
GROUP BY ALL
"""

LOG_PROBLEMS = f"""
WITH active AS (
    SELECT *, coalesce({tag_sql("run_type")}, '') AS run_type, {tag_sql("parent_run_id")} AS parent
    FROM runs r WHERE lifecycle = 'active'
)
SELECT run_id, 'unknown_run' AS problem FROM (
    SELECT run_id FROM run_params UNION SELECT run_id FROM run_tags UNION SELECT run_id FROM run_metrics
    UNION SELECT run_id FROM saved_models EXCEPT SELECT run_id FROM runs
)
UNION ALL SELECT run_id, 'unknown_experiment' FROM active ANTI JOIN experiments USING (experiment_id)
UNION ALL SELECT run_id, 'bad_times' FROM active WHERE coalesce(end_ts < start_ts, status <> 1)
UNION ALL SELECT run_id, 'bad_type' FROM active WHERE run_type NOT IN ('parent', 'trial')
UNION ALL SELECT run_id, 'lost_parent' FROM active ANTI JOIN runs ON parent = runs.run_id WHERE run_type = 'trial'
UNION ALL SELECT run_id, 'no_result' FROM active
    ANTI JOIN run_metrics m
        ON m.run_id = active.run_id AND metric_key = if(run_type = 'parent', 'best_val_loss', 'val_loss')
    WHERE status = 3 AND run_type IN ('parent', 'trial')
UNION ALL SELECT run_id, 'no_model' FROM active
    ANTI JOIN (FROM saved_models WHERE artifact_path = 'best_model') USING (run_id)
    WHERE status = 3 AND run_type = 'parent'
UNION ALL SELECT run_id, 'not_finite' FROM active
    SEMI JOIN (FROM run_metrics WHERE NOT isfinite(metric_value)) USING (run_id)
"""
