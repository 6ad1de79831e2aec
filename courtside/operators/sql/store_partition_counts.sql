-- Rows, players, teams and last load per pull partition of both tables.
SELECT 'player_stats' AS "table", SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID,
       count(*) AS rows, count(DISTINCT PLAYER_ID) AS players, count(DISTINCT TEAM_ID) AS teams,
       max(LOADED_AT) AS last_loaded_at
FROM player_stats GROUP BY SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID
UNION ALL
SELECT 'team_stats', SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID,
       count(*), CAST(NULL AS BIGINT), count(DISTINCT TEAM_ID), max(LOADED_AT)
FROM team_stats GROUP BY SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID
