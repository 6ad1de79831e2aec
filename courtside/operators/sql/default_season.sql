-- Season of every roster request: as given, or the player table's latest.
SELECT request_id,
       CASE WHEN season IS NULL OR season = '' THEN (SELECT max(SEASON) FROM player_stats) ELSE season END AS season,
       (season IS NULL OR season = '') AS defaulted
FROM roster_requests
