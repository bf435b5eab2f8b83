"""DuckDB SQL equivalents of the ``history`` outputs."""

from seriescast.plans.ingest_sql import CURRENT_BARS, MERGED_BARS


def period_bars_sql(bars_sql: str, years: int) -> str:
    """Return SQL that selects the bars within ``years`` years of each ticker's latest bar."""
    return f"FROM ({bars_sql}) QUALIFY bar_date > max(bar_date) OVER (PARTITION BY ticker) - INTERVAL {years} YEAR"


def adjusted_bars_sql(bars_sql: str) -> str:
    """Return SQL that adjusts bar prices for payouts."""
    return f"""
    SELECT * REPLACE (open_px * factor AS open_px, high_px * factor AS high_px, low_px * factor AS low_px,
                      adj_close AS close_px)
    FROM (SELECT *, adj_close / nullif(close_px, 0) AS factor FROM ({bars_sql}))
    """


def rolling_stats_sql(bars_sql: str) -> str:
    """Return SQL that adds returns, moving averages and standard deviations, collecting window frames into lists."""
    return f"""
    WITH filled AS (
        SELECT *, row_number() OVER dated AS bar_no, close_px - lag(close_px) OVER dated AS price_change,
               last_value(close_px IGNORE NULLS) OVER dated AS known
        FROM ({bars_sql}) WINDOW dated AS (PARTITION BY ticker ORDER BY bar_date)
    ), returns AS (
        SELECT *, known / nullif(lag(known) OVER (PARTITION BY ticker ORDER BY bar_date), 0) - 1 AS ret FROM filled
    ), frames AS (
        SELECT *, list(close_px) OVER last20 AS closes20, list(close_px) OVER last50 AS closes50,
               list(ret) OVER last20 AS returns20
        FROM returns
        WINDOW last20 AS (PARTITION BY ticker ORDER BY bar_date ROWS 19 PRECEDING),
               last50 AS (PARTITION BY ticker ORDER BY bar_date ROWS 49 PRECEDING)
    )
    SELECT * EXCLUDE (closes20, closes50, returns20),
           if(list_count(closes20) = 20, list_avg(closes20), NULL) AS ma20,
           if(list_count(closes50) = 50, list_avg(closes50), NULL) AS ma50,
           if(list_count(closes20) = 20, list_stddev_samp(closes20), NULL) AS std20,
           if(list_count(returns20) = 20, list_stddev_samp(returns20), NULL) AS volatility
    FROM frames
    """


def indicators_sql(bars_sql: str) -> str:
    """Return SQL that adds the rolling statistics and computes RSI from its recursive definition."""
    return f"""
    WITH RECURSIVE rolled AS MATERIALIZED ({rolling_stats_sql(bars_sql)}), smoothed AS (
        SELECT ticker, bar_no, 0::DOUBLE AS gain, 0::DOUBLE AS loss FROM rolled WHERE bar_no = 1
        UNION ALL
        SELECT r.ticker, r.bar_no, (13 * gain + if(price_change > 0, price_change, 0)) / 14,
               (13 * loss + if(price_change < 0, -price_change, 0)) / 14
        FROM smoothed s JOIN rolled r ON r.ticker = s.ticker AND r.bar_no = s.bar_no + 1
    )
    SELECT *, if(bar_no > 13, gain, NULL) AS avg_gain, if(bar_no > 13, loss, NULL) AS avg_loss,
           if(avg_loss = 0, 100, 100 - 100 / (1 + avg_gain / avg_loss)) AS rsi
    FROM rolled JOIN smoothed USING (ticker, bar_no)
    """


PERIOD_BARS = f"""
SELECT '5y' AS period_name, ticker, bar_date, close_px, volume FROM ({period_bars_sql(CURRENT_BARS, 5)})
UNION ALL
SELECT '20y', ticker, bar_date, close_px, volume FROM ({period_bars_sql(CURRENT_BARS, 20)})
"""

ADJUSTED_BARS = f"""
SELECT ticker, bar_date, factor, open_px, high_px, low_px, close_px, volume FROM ({adjusted_bars_sql(CURRENT_BARS)})
"""

ADJUSTED_CANDLES = f"""
SELECT ticker, bar_date, open_px, high_px, low_px, close_px, volume FROM ({adjusted_bars_sql(period_bars_sql(CURRENT_BARS, 20))})
"""

CALENDAR_FIELDS = """
SELECT DISTINCT ticker, bar_date, (isodow(bar_date) - 1)::INT AS day_of_week, month(bar_date)::INT AS month_no,
       dayname(bar_date) AS day_name, strftime(bar_date, '%Y-%m-%d') AS date_text
FROM daily_bars
"""

DAILY_RETURNS = f"SELECT ticker, bar_date, close_px, price_change, ret FROM ({rolling_stats_sql(CURRENT_BARS)})"

MOVING_AVERAGES = (
    f"SELECT ticker, bar_date, ma20, ma50 FROM ({rolling_stats_sql(CURRENT_BARS)})"
)

ROLLING_VOLATILITY = f"""
SELECT ticker, bar_date, volatility, volatility * sqrt(252) AS annual_volatility FROM ({rolling_stats_sql(CURRENT_BARS)})
"""

BOLLINGER_BANDS = f"""
SELECT ticker, bar_date, close_px, ma20 AS sma20, std20, ma20 + 2 * std20 AS upper_band, ma20 - 2 * std20 AS lower_band
FROM ({rolling_stats_sql(CURRENT_BARS)})
"""

RELATIVE_STRENGTH = f"SELECT ticker, bar_date, avg_gain, avg_loss, rsi FROM ({indicators_sql(CURRENT_BARS)})"


def business_days_sql(last_dates_sql: str) -> str:
    """Return SQL that expands each row into the 40 weekdays after its ``last_date``."""
    return f"""
    SELECT * EXCLUDE (days), last_date + days::INT AS forecast_date,
           (row_number() OVER (PARTITION BY ticker ORDER BY days))::INT AS step
    FROM (SELECT *, unnest(range(1, 70)) AS days FROM ({last_dates_sql}))
    WHERE isodow(forecast_date) <= 5
    QUALIFY step <= 40
    """


FORECAST_CALENDAR = f"""
SELECT ticker, step, last_date, forecast_date, strftime(forecast_date, '%Y-%m-%d') AS date_text
FROM ({business_days_sql("SELECT ticker, max(bar_date) AS last_date FROM daily_bars GROUP BY ticker")})
"""

REFRESHED_INDICATORS = f"""
SELECT ticker, bar_date, close_px, ret, ma20, ma50, volatility, rsi
FROM ({indicators_sql(MERGED_BARS)})
QUALIFY bool_or(action <> 'kept') OVER (PARTITION BY ticker ORDER BY bar_date)
"""
