"""DuckDB SQL reference queries for the ``baselines`` jobs that need no matrix algebra."""

from seriescast.plans.datasets_sql import SEQUENCE_TARGETS
from seriescast.plans.history_sql import business_days_sql

LAST_CLOSE_ERRORS = f"""
SELECT ticker, split, count(*) AS n, avg(miss * miss) AS mse, sqrt(mse) AS rmse, avg(abs(miss)) AS mae,
       CASE WHEN n = 1 THEN NULL WHEN count(DISTINCT close_px) = 1 THEN (mse = 0)::DOUBLE
            ELSE 1 - sum(miss * miss) / sum(spread * spread) END AS r2
FROM (
    SELECT *, close_px - previous AS miss, close_px - avg(close_px) OVER (PARTITION BY ticker, split) AS spread
    FROM ({SEQUENCE_TARGETS})
) GROUP BY ticker, split
"""

_AR1_FITTED_PAIRS = f"""
WITH pairs AS MATERIALIZED (SELECT ticker, bar_date, split, previous AS x, close_px AS y FROM ({SEQUENCE_TARGETS})),
means AS (SELECT ticker, avg(x) AS mx, avg(y) AS my FROM pairs WHERE split = 'train' GROUP BY ticker),
lines AS (
    SELECT ticker, sum((x - mx) * (y - my)) / sum((x - mx) * (x - mx)) AS slope, my - slope * mx AS intercept
    FROM pairs JOIN means USING (ticker) WHERE split = 'train' GROUP BY ticker, mx, my HAVING count(DISTINCT x) > 1
)
SELECT *, y - (intercept + slope * x) AS miss FROM pairs JOIN lines USING (ticker)
"""

AR1_FITS = f"""
SELECT ticker, count(*) FILTER (split = 'train') AS n_train, count(*) FILTER (split = 'val') AS n_val, slope, intercept,
       sqrt(avg(miss * miss) FILTER (split = 'train')) AS train_rmse,
       sqrt(avg(miss * miss) FILTER (split = 'val')) AS val_rmse, avg(abs(miss)) FILTER (split = 'val') AS val_mae
FROM ({_AR1_FITTED_PAIRS}) GROUP BY ALL
"""

_AR1_FORECAST_ORIGINS = f"""
SELECT ticker, slope, intercept, max(bar_date) AS last_date, arg_max(x, bar_date) AS origin
FROM ({_AR1_FITTED_PAIRS}) GROUP BY ALL
"""

AR1_FORECASTS = f"""
SELECT ticker, step, forecast_date,
       origin * pow(slope, step) + intercept * list_sum([pow(slope, k) FOR k IN range(step)]) AS predicted
FROM ({business_days_sql(_AR1_FORECAST_ORIGINS)})
"""
