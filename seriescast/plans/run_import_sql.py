"""DuckDB SQL equivalents of the ``run_import`` outputs that do not involve newly generated IDs."""

from seriescast.plans.ingest_sql import NUMBER_PATTERN

_FILES = """
SELECT string_split(file_path, '/') AS parts, parts[1] AS experiment_id, parts[2] AS run_id, parts[3] AS section,
       array_to_string(parts[4:], '/') AS entry_key, body
FROM store_files WHERE parts[1] <> '' AND parts[2] <> ''
"""

_LINES = rf"""
SELECT * EXCLUDE (body, lines), unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM ({_FILES}))
"""

_PARAM_AND_TAG_FILES = (
    f"FROM ({_FILES}) WHERE section IN ('params', 'tags') AND entry_key <> ''"
)


def _millis_to_timestamp_sql(expr: str) -> str:
    millis = f"if(regexp_full_match({expr}, '[0-9]{{1,13}}'), {expr}, NULL)::BIGINT"
    return f"timezone('UTC', make_timestamp({millis} * 1000))"


STORE_RUNS = f"""
WITH pairs AS (
    SELECT parts, line[:strpos(line, ': ') - 1] AS name, arg_max(line[strpos(line, ': ') + 2:], line_no) AS raw
    FROM ({_LINES}) WHERE parts[-1] = 'meta.yaml' AND contains(line, ': ') GROUP BY ALL
), metas AS (
    SELECT parts, map(list(name), list(CASE WHEN raw LIKE $$'%'$$ THEN raw[2:-2] ELSE nullif(raw, 'null') END)) AS meta
    FROM pairs GROUP BY parts
), listed AS (
    SELECT experiment_id, run_id,
           list_sort(list(entry_key || '=' || body) FILTER (section = 'params')) AS all_params,
           list_sort(list(entry_key || '=' || body) FILTER (section = 'tags')) AS all_tags
    FROM ({_PARAM_AND_TAG_FILES}) GROUP BY ALL
)
SELECT experiment_id, run_id, experiment_name, meta['run_name'] AS run_name,
       {_millis_to_timestamp_sql("meta['start_time']")} AS start_ts, {_millis_to_timestamp_sql("meta['end_time']")} AS end_ts,
       if(regexp_full_match(meta['status'], '[0-9]{{1,9}}'), meta['status'], NULL)::INT AS status,
       meta['lifecycle_stage'] AS lifecycle, coalesce(all_params, []) AS params, coalesce(all_tags, []) AS tags
FROM (SELECT parts[1] AS experiment_id, parts[2] AS run_id, meta FROM metas WHERE len(parts) = 3)
LEFT JOIN (SELECT parts[1] AS experiment_id, meta['name'] AS experiment_name FROM metas WHERE len(parts) = 2)
    USING (experiment_id)
LEFT JOIN listed USING (experiment_id, run_id)
WHERE start_ts IS NOT NULL AND status IS NOT NULL AND lifecycle IS NOT NULL
"""

STORE_METRICS = f"""
SELECT experiment_id, run_id, entry_key AS metric_key, line_no, {_millis_to_timestamp_sql("split_part(line, ' ', 1)")} AS logged_at,
       split_part(line, ' ', 2)::DOUBLE AS metric_value, split_part(line, ' ', 3)::INT AS step
FROM ({_LINES})
WHERE section = 'metrics' AND entry_key <> ''
  AND regexp_full_match(line, '[0-9]{{1,13}} ({NUMBER_PATTERN}|nan|inf|-inf) -?[0-9]{{1,9}}')
"""

MERGED_RUNS = f"""
WITH scanned AS (
    FROM ({STORE_RUNS}) QUALIFY experiment_id = max(experiment_id) OVER (PARTITION BY run_id)
), keyed AS (
    SELECT run_id, section, entry_key FROM ({_PARAM_AND_TAG_FILES}) SEMI JOIN scanned USING (experiment_id, run_id)
    UNION SELECT run_id, 'params', param_key FROM run_params
    UNION SELECT run_id, 'tags', tag_key FROM run_tags
), lines AS (
    SELECT run_id, metric_key, logged_at, metric_value, step
    FROM ({STORE_METRICS}) SEMI JOIN scanned USING (experiment_id, run_id)
    UNION SELECT run_id, metric_key, logged_at, metric_value, step FROM run_metrics
), merged AS (
    SELECT run_id, if(run_id IN (SELECT run_id FROM runs), 'updated', 'inserted') AS action,
           experiment_id, status, end_ts
    FROM scanned
    UNION ALL SELECT run_id, 'kept', experiment_id, status, end_ts FROM runs ANTI JOIN scanned USING (run_id)
)
SELECT *, (SELECT count(*) FROM keyed WHERE run_id = merged.run_id AND section = 'params') AS n_params,
       (SELECT count(*) FROM keyed WHERE run_id = merged.run_id AND section = 'tags') AS n_tags,
       (SELECT count(*) FROM lines WHERE run_id = merged.run_id) AS n_metric_lines
FROM merged
"""

LONG_RUN_LOG = """
WITH entries AS (
    SELECT run_id, 'param' AS kind, param_key AS entry_key, param_value AS text_value FROM run_params
    UNION SELECT run_id, 'tag', tag_key, tag_value FROM run_tags
    UNION BY NAME
    SELECT run_id, 'metric' AS kind, metric_key AS entry_key, metric_value, step, logged_at FROM run_metrics
)
SELECT nullif(max(text_value) FILTER (kind = 'tag' AND entry_key = 'ticker') OVER (PARTITION BY run_id), '') AS ticker,
       experiment_id, entries.*
FROM entries JOIN runs USING (run_id)
"""
