"""DuckDB SQL equivalent of the ``requests`` output that does not require model inference."""

CHECKED_REQUESTS = """
WITH judged AS (
    SELECT request_id, endpoint, ltrim(n_days, '0') AS digits,
           CASE WHEN endpoint NOT IN ('stocks', 'visualize', 'predict') THEN 'no_route'
                WHEN endpoint = 'stocks' THEN 'accepted'
                WHEN endpoint = 'predict' AND regexp_full_match(n_days, '-?[0-9]+') IS NOT TRUE THEN 'bad_number'
                WHEN (ticker IN (SELECT ticker FROM stocks)) IS NOT TRUE THEN 'not_found'
                WHEN endpoint = 'visualize' THEN 'accepted'
                WHEN digits = '' OR digits LIKE '-%' THEN 'too_near'
                WHEN len(digits) > 2 OR try_cast(digits AS INT) > 40 THEN 'too_far'
                ELSE 'accepted' END AS outcome
    FROM (SELECT DISTINCT * FROM api_requests)
)
SELECT request_id, outcome,
       CASE WHEN outcome = 'accepted' THEN 200 WHEN outcome = 'bad_number' THEN 422
            WHEN outcome IN ('no_route', 'not_found') THEN 404 ELSE 400 END AS status_code,
       if(outcome = 'accepted' AND endpoint = 'predict', digits, NULL)::INT AS horizon,
       CASE WHEN horizon >= 30 THEN 'low' WHEN horizon < 30 THEN 'ok' END AS reliability
FROM judged
"""
