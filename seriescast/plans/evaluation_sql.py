"""DuckDB SQL equivalent of the ``evaluation`` output that does not require model inference."""

from seriescast.plans.datasets_sql import FEATURE_ROWS, complete_features_sql
from seriescast.plans.history_sql import period_bars_sql
from seriescast.plans.ingest_sql import CURRENT_BARS
from seriescast.plans.run_reports_sql import BEST_SEARCHES

_BARS_AT_TRAINING = (
    f"FROM ({CURRENT_BARS}) JOIN trainings USING (ticker) WHERE bar_date < trained_on"
)

SCALER_DRIFT = f"""
WITH trainings AS (
    SELECT ticker, run_id, make_timestamp(epoch_us(start_ts))::DATE AS trained_on
    FROM ({BEST_SEARCHES}) JOIN runs USING (run_id)
), trained AS (
    SELECT ticker, min(close_px) AS trained_lo, max(close_px) AS trained_hi
    FROM ({complete_features_sql(period_bars_sql(_BARS_AT_TRAINING, 5))}) GROUP BY ticker
)
SELECT ticker, run_id, trained_on, trained_lo, trained_hi, min(close_px) AS serving_lo, max(close_px) AS serving_hi,
       count(*) FILTER (bar_date >= trained_on) AS n_new,
       if(trained_lo IS NULL, NULL,
          count(*) FILTER (bar_date >= trained_on AND (close_px < trained_lo OR close_px > trained_hi))) AS n_outside
FROM trainings JOIN ({FEATURE_ROWS}) USING (ticker) LEFT JOIN trained USING (ticker)
GROUP BY ticker, run_id, trained_on, trained_lo, trained_hi
"""
