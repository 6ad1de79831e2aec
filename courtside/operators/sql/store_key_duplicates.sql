-- Keys stored more than once, with copies, distinct versions and last load.
WITH pc AS (
  SELECT SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, PLAYER_ID AS entity_id,
         count(*) AS copies, max(LOADED_AT) AS latest_loaded_at
  FROM player_stats GROUP BY ALL
), pv AS (
  SELECT SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, PLAYER_ID AS entity_id, count(*) AS versions
  FROM (SELECT DISTINCT * FROM player_stats) GROUP BY ALL
), tc AS (
  SELECT SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, TEAM_ID AS entity_id,
         count(*) AS copies, max(LOADED_AT) AS latest_loaded_at
  FROM team_stats GROUP BY ALL
), tv AS (
  SELECT SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, TEAM_ID AS entity_id, count(*) AS versions
  FROM (SELECT DISTINCT * FROM team_stats) GROUP BY ALL
)
SELECT 'player_stats' AS "table", SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, entity_id,
       copies, versions, latest_loaded_at
FROM pc JOIN pv USING (SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, entity_id) WHERE copies >= 2
UNION ALL
SELECT 'team_stats', SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, entity_id, copies, versions, latest_loaded_at
FROM tc JOIN tv USING (SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, entity_id) WHERE copies >= 2
