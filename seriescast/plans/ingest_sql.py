"""DuckDB SQL equivalents of the ``ingest`` outputs."""

NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

CURRENT_BARS = """
SELECT ticker, bar_date,
       if(isfinite(open_px), open_px, NULL) AS open_px,
       if(isfinite(high_px), high_px, NULL) AS high_px,
       if(isfinite(low_px), low_px, NULL) AS low_px,
       if(isfinite(close_px), close_px, NULL) AS close_px,
       if(isfinite(adj_close), adj_close, NULL) AS adj_close,
       volume, fetched_at,
       count(DISTINCT fetched_at) OVER (PARTITION BY ticker, bar_date) AS downloads
FROM daily_bars
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY fetched_at DESC) = 1
"""

_FILE_LINES = rf"""
texts AS (
    SELECT file_id, ticker, fetched_at, list_filter(regexp_split_to_array(body, '\r?\n'), lambda l: l <> '') AS lines
    FROM (SELECT DISTINCT * FROM bar_files)
), files AS (
    SELECT *, string_split(lines[1], ',') AS names,
           names[1] IN ('Date', 'Price') AND 'Close' IN names AND len(names) = list_unique(names) AS usable
    FROM texts
), cells AS (
    SELECT file_id, ticker, fetched_at, names, line_no, string_split(line, ',') AS fields,
           [nullif(fields[list_position(names, title)], '')
            FOR title IN ['Open', 'High', 'Low', 'Close', 'Adj Close']] AS prices,
           nullif(fields[list_position(names, 'Volume')], '') AS volume
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files WHERE usable)
    WHERE line_no > if(names[1] = 'Price', 3, 1)
), judged AS (
    SELECT *, try_cast(fields[1] AS DATE) AS bar_date,
           len(fields) = len(names)
           AND regexp_full_match(fields[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
           AND coalesce(bar_date >= DATE '0001-01-01', false)
           AND regexp_full_match(coalesce(volume, '0'), '[0-9]{{1,18}}')
           AND list_bool_and([p IS NULL
                              OR (regexp_full_match(p, '{NUMBER_PATTERN}') AND isfinite(try_cast(p AS DOUBLE))) IS TRUE
                              FOR p IN prices]) AS good
    FROM cells
)
"""

FILE_BARS = f"""
WITH {_FILE_LINES}
SELECT file_id, bar_date, ticker, prices[1]::DOUBLE AS open_px, prices[2]::DOUBLE AS high_px,
       prices[3]::DOUBLE AS low_px, prices[4]::DOUBLE AS close_px, prices[5]::DOUBLE AS adj_close,
       volume::BIGINT AS volume, fetched_at
FROM judged WHERE good
QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, bar_date)
"""

FILE_REPORT = f"""
WITH {_FILE_LINES}, tallies AS (
    SELECT file_id, count(*) FILTER (good) AS n_good, count(*) FILTER (NOT good) AS n_bad,
           min(bar_date) FILTER (good) AS first_date, max(bar_date) FILTER (good) AS last_date
    FROM judged GROUP BY file_id
)
SELECT file_id, ticker,
       CASE WHEN lines[1] IS NULL THEN 'empty' WHEN NOT usable THEN 'bad_header'
            WHEN n_good > 0 THEN 'ok' ELSE 'no_data' END AS status,
       coalesce(n_good, 0) AS good_lines, coalesce(n_bad, 0) AS bad_lines, first_date, last_date
FROM files LEFT JOIN tallies USING (file_id)
"""

MERGED_BARS = f"""
SELECT * EXCLUDE (downloads),
       CASE WHEN file_id IS NULL THEN 'kept'
            WHEN count(downloads) OVER (PARTITION BY ticker, bar_date) > 0 THEN 'updated' ELSE 'inserted' END AS action
FROM (({CURRENT_BARS}) UNION ALL BY NAME ({FILE_BARS}))
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY fetched_at DESC, file_id DESC NULLS LAST) = 1
"""

TRADE_BARS = """
SELECT ticker, make_timestamp(epoch_us(trade_ts))::DATE AS bar_date,
       first(price ORDER BY trade_ts, trade_id) AS open_px, max(price) AS high_px, min(price) AS low_px,
       last(price ORDER BY trade_ts, trade_id) AS close_px, sum(quantity)::BIGINT AS volume, count(*) AS n_trades
FROM (SELECT DISTINCT * FROM trades)
WHERE isfinite(price) AND price > 0 AND quantity > 0
GROUP BY ALL
"""
