"""DuckDB SQL equivalents of the ``datasets`` outputs that do not use random sampling."""

from seriescast.plans.exploration_sql import CLEAN_ADJUSTED_BARS
from seriescast.plans.history_sql import indicators_sql, period_bars_sql
from seriescast.plans.ingest_sql import CURRENT_BARS
from seriescast.settings import FEATURES


def complete_features_sql(bars_sql: str) -> str:
    """Return SQL that computes the nine features from the given bars and drops rows with nulls."""
    return f"""
    FROM (
        SELECT ticker, bar_date, close_px, (isodow(bar_date) - 1)::INT AS day_of_week, month(bar_date)::INT AS month_no,
               volume, ret, ma20, ma50, volatility, rsi
        FROM ({indicators_sql(bars_sql)})
    ) WHERE COLUMNS(*) IS NOT NULL
    """


def _min_sql(column: str) -> str:
    return f"min({column}::DOUBLE) OVER (PARTITION BY ticker)"


def _range_sql(column: str) -> str:
    return f"coalesce(nullif(max({column}::DOUBLE) OVER (PARTITION BY ticker) - {_min_sql(column)}, 0), 1)"


def _min_max_scale_sql(column: str) -> str:
    return f"(({column} - {_min_sql(column)}) / {_range_sql(column)})::FLOAT"


def _sequences(features_sql: str, target_column: str, holdout_split: str) -> str:
    """Return SQL that maps listed stocks' rows to their input sequences; ``seq_idx`` is negative if a row has none."""
    return f"""
    SELECT *, (row_number() OVER dated - 61)::INT AS seq_idx, {_min_max_scale_sql(target_column)} AS y,
           lag(bar_date, 60) OVER dated AS window_start, lag(bar_date) OVER dated AS window_end,
           lag(close_px) OVER dated AS previous, [{", ".join(map(_min_max_scale_sql, FEATURES))}] AS scaled_row,
           if(seq_idx < 9 * (count(*) OVER (PARTITION BY ticker) - 60) // 10, 'train', '{holdout_split}') AS split
    FROM ({features_sql}) SEMI JOIN stocks USING (ticker)
    WINDOW dated AS (PARTITION BY ticker ORDER BY bar_date)
    """


FEATURE_ROWS = complete_features_sql(period_bars_sql(CURRENT_BARS, 5))

ADJUSTED_FEATURE_ROWS = f"""
SELECT * REPLACE (volatility * sqrt(252) AS volatility),
       lead(close_px) OVER (PARTITION BY ticker ORDER BY bar_date) AS target
FROM ({complete_features_sql(f"FROM ({CLEAN_ADJUSTED_BARS}) QUALIFY count(*) OVER (PARTITION BY ticker) >= 120")})
QUALIFY target IS NOT NULL
"""

HISTORY_STATUS = f"""
SELECT ticker, coalesce(bars.n, 0) AS n_bars, coalesce(features.n, 0) AS n_feature_rows,
       CASE WHEN n_bars = 0 THEN 'no_data' WHEN n_feature_rows <= 60 THEN 'too_short' ELSE 'ok' END AS status,
       coalesce(clean.n, 0) AS n_adjusted_bars, if(n_adjusted_bars < 120, 'too_short', 'ok') AS adjusted_status
FROM stocks
LEFT JOIN (SELECT ticker, count(*) AS n FROM ({period_bars_sql(CURRENT_BARS, 5)}) GROUP BY ticker) bars USING (ticker)
LEFT JOIN (SELECT ticker, count(*) AS n FROM ({FEATURE_ROWS}) GROUP BY ticker) features USING (ticker)
LEFT JOIN (SELECT ticker, count(*) AS n FROM ({CLEAN_ADJUSTED_BARS}) GROUP BY ticker) clean USING (ticker)
"""

_FEATURE_VALUES = f"""
SELECT ticker, bar_date, unnest({list(FEATURES)}) AS feature, unnest(range(9))::INT AS feature_no,
       unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS x
FROM ({FEATURE_ROWS})
"""

SCALER_BOUNDS = f"""
SELECT ticker, feature, feature_no, min(x) AS lo, max(x) AS hi, if(hi = lo, 1, hi - lo) AS span
FROM ({_FEATURE_VALUES}) GROUP BY ticker, feature, feature_no
"""

SCALED_FEATURES = f"""
SELECT ticker, bar_date, {", ".join(f"{_min_max_scale_sql(name)} AS {alias}" for name, alias in FEATURES.items())},
       s_close::DOUBLE * {_range_sql("close_px")} + {_min_sql("close_px")} AS restored_close
FROM ({FEATURE_ROWS})
"""

SEQUENCE_TARGETS = (
    f"FROM ({_sequences(FEATURE_ROWS, 'close_px', 'val')}) WHERE seq_idx >= 0"
)

TRAINING_SEQUENCES = f"""
SELECT ticker, seq_idx, bar_date, window_start, window_end, split, close_px, y FROM ({SEQUENCE_TARGETS})
"""

ADJUSTED_SEQUENCES = f"""
SELECT ticker, seq_idx, bar_date, window_start, window_end, split, target, y
FROM ({_sequences(ADJUSTED_FEATURE_ROWS, "target", "test")}) WHERE seq_idx >= 0
"""

LOOKBACK_SEQUENCES = f"""
SELECT ticker, seq_idx, split,
       list(scaled_row) OVER (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS x, y
FROM ({_sequences(FEATURE_ROWS, "close_px", "val")}) QUALIFY len(x) = 60
"""

SPLIT_COUNTS = f"""
SELECT ticker, split, count(*) AS n_sequences, (sum(count(*)) OVER (PARTITION BY ticker))::BIGINT AS n_total,
       min(bar_date) AS first_date, max(bar_date) AS last_date, (n_sequences + 31) // 32 AS n_batches,
       (n_sequences - 32 * (n_batches - 1))::INT AS last_batch_size
FROM ({SEQUENCE_TARGETS}) GROUP BY ticker, split
"""

TRAIN_ONLY_BOUNDS = f"""
WITH cells AS (
    FROM ({_FEATURE_VALUES})
    JOIN (SELECT ticker, max(bar_date) AS cut FROM ({SEQUENCE_TARGETS}) WHERE split = 'train' GROUP BY ticker)
    USING (ticker)
), fitted AS (
    SELECT ticker, feature, min(x) AS lo, max(x) AS hi FROM cells WHERE bar_date <= cut GROUP BY ALL
)
SELECT ticker, feature, lo, hi, min(s) AS val_min, max(s) AS val_max,
       count(*) FILTER (s < -1e-9 OR s > 1 + 1e-9) AS n_outside
FROM (SELECT *, (x - lo) / if(hi = lo, 1, hi - lo) AS s FROM cells JOIN fitted USING (ticker, feature))
WHERE bar_date > cut GROUP BY ALL
"""
