"""DuckDB SQL equivalents of the exact (non-approximate) ``exploration`` outputs."""

from seriescast.plans.history_sql import (
    DAILY_RETURNS,
    adjusted_bars_sql,
    period_bars_sql,
    rolling_stats_sql,
)
from seriescast.plans.ingest_sql import CURRENT_BARS

_WITH_DIRECTION = f"SELECT *, if(close_px >= open_px, 'up', 'down') AS direction FROM ({CURRENT_BARS})"

_COMPLETE_CANDLE = "open_px + high_px + low_px + close_px + volume IS NOT NULL"

CLEAN_ADJUSTED_BARS = f"FROM ({adjusted_bars_sql(period_bars_sql(_WITH_DIRECTION, 20))}) WHERE {_COMPLETE_CANDLE}"

CHART_ROWS = f"""
SELECT ticker, bar_date, open_px, high_px, low_px, close_px, volume, direction, ret, ma20 AS sma20,
       ma20 + 2 * std20 AS upper_band, ma20 - 2 * std20 AS lower_band, volatility * sqrt(252) AS annual_volatility
FROM ({rolling_stats_sql(CLEAN_ADJUSTED_BARS)})
"""

FIRST_BARS = f"""
SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY bar_date) - 1)::INT AS bar_no, bar_date,
       open_px, high_px, low_px, close_px, volume
FROM ({CURRENT_BARS}) QUALIFY bar_no < 5
"""

_UNPIVOT_COLUMNS = """
ticker, unnest(['open_px', 'high_px', 'low_px', 'close_px', 'adj_close', 'volume']) AS column_name,
unnest([open_px, high_px, low_px, close_px, adj_close, volume::DOUBLE]) AS x
"""

NULL_COUNTS = f"""
SELECT ticker, column_name, count(*) AS n_bars, count(*) FILTER (x IS NULL) AS n_null
FROM (SELECT {_UNPIVOT_COLUMNS} FROM ({CURRENT_BARS})) GROUP BY ALL
"""

BAR_STATISTICS = f"""
SELECT ticker, column_name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS lo,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS hi
FROM (SELECT {_UNPIVOT_COLUMNS} FROM ({CURRENT_BARS}) WHERE adj_close + {_COMPLETE_CANDLE}) GROUP BY ALL
"""

RETURN_HISTOGRAM = f"""
SELECT ticker, bin_no, bin_no / 200 AS bin_lo, (bin_no + 1) / 200 AS bin_hi, n,
       n / sum(n) OVER (PARTITION BY ticker) AS share
FROM (
    SELECT ticker, greatest(-20, least(19, floor(ret * 200)))::INT AS bin_no, count(*) AS n
    FROM ({DAILY_RETURNS}) WHERE ret IS NOT NULL GROUP BY ALL
)
"""

CANDLES = f"""
SELECT ticker, bar_date, open_px, high_px, low_px, close_px, volume, direction
FROM ({_WITH_DIRECTION}) WHERE {_COMPLETE_CANDLE}
"""

BAR_QUALITY = f"""
WITH raw AS (
    SELECT ticker, bar_date, count(*) AS copies, count(DISTINCT close_px) FILTER (isfinite(close_px)) AS closes
    FROM daily_bars GROUP BY ALL
), bars AS (
    SELECT *, lead(bar_date) OVER (PARTITION BY ticker ORDER BY bar_date) - bar_date AS gap FROM ({CURRENT_BARS})
)
SELECT ticker, ticker IN (SELECT ticker FROM stocks) AS listed, sum(copies)::BIGINT AS n_rows, count(*) AS n_bars,
       count(*) FILTER (closes > 1) AS n_revised, count(*) FILTER (close_px IS NULL) AS n_null_close,
       count(*) FILTER (close_px <= 0) AS n_nonpositive_close, count(*) FILTER (high_px < low_px) AS n_inverted,
       min(bar_date) AS first_date, max(bar_date) AS last_date, max(gap)::INT AS longest_gap
FROM bars JOIN raw USING (ticker, bar_date) GROUP BY ticker
"""
