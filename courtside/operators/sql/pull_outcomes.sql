-- Outcome of every attempted pull.
WITH per_attempt AS (
  SELECT run_id, entity, SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, attempt,
         bool_or(status = 'ok') AS any_ok,
         min(CASE WHEN status = 'ok' THEN response_id END) AS ok_id,
         min(fetched_at) AS first_at, max(fetched_at) AS last_at
  FROM responses GROUP BY ALL
)
SELECT run_id, entity, SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID,
       CAST(max(attempt) AS INTEGER) AS attempts,
       CAST(sum(CASE WHEN any_ok THEN 0 ELSE 1 END) AS INTEGER) AS failed_attempts,
       bool_or(any_ok) AS succeeded,
       arg_min(ok_id, attempt) FILTER (WHERE any_ok) AS ok_response_id,
       min(first_at) AS first_fetched_at, max(last_at) AS last_fetched_at
FROM per_attempt GROUP BY ALL
