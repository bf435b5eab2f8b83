"""DuckDB SQL equivalents of the ``models`` outputs that do not require model inference."""

from seriescast.plans.datasets_sql import SEQUENCE_TARGETS
from seriescast.plans.run_reports_sql import BEST_SEARCHES

SERVED_NETWORKS = f"""
SELECT ticker, run_id, best_val_loss, hidden_size, num_layers, weights,
       CASE WHEN status <> 'ok' THEN status
            WHEN artifact_path IS NULL THEN 'no_model'
            WHEN input_size = 9 AND h >= 1 AND num_layers >= 1
                 AND len(weights) = 4 * h * (9 + h + 2) + (num_layers - 1) * 4 * h * (2 * h + 2) + h + 1
                 AND len(weights) = len(list_filter(weights, lambda w: isfinite(w))) THEN 'ok'
            ELSE 'bad_model' END AS model_status
FROM ({BEST_SEARCHES})
LEFT JOIN (SELECT *, hidden_size::HUGEINT AS h FROM saved_models WHERE artifact_path = 'best_model') USING (run_id)
"""

EXPORTED_MODELS = f"""
SELECT ticker, run_id, replace(replace(ticker, '=', ''), '.', '_') || '_lstm' AS model_name,
       count(*) OVER (PARTITION BY model_name) > 1 AS name_clash, hidden_size, num_layers,
       len(weights)::INT AS n_weights
FROM ({SERVED_NETWORKS}) WHERE model_status = 'ok'
"""

SERVING_STATE = f"""
SELECT ticker,
       CASE WHEN model_status <> 'ok' THEN model_status
            WHEN ticker NOT IN (SELECT ticker FROM daily_bars) THEN 'no_data'
            WHEN n IS NULL THEN 'too_short' ELSE 'ready' END AS status,
       run_id, coalesce(n, 0) AS n_val, last_date, last_close
FROM ({SERVED_NETWORKS})
LEFT JOIN (
    SELECT ticker, count(*) FILTER (split = 'val') AS n, max(bar_date) AS last_date,
           arg_max(close_px, bar_date) AS last_close
    FROM ({SEQUENCE_TARGETS}) GROUP BY ticker
) USING (ticker)
"""
