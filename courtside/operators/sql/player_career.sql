-- Every player's regular-season per-game Base rows in season order.
WITH latest AS (
  SELECT * FROM player_stats
  WHERE MEASURE = 'Base' AND SEASON_TYPE = 'Regular Season' AND PER_MODE = 'PerGame'
  QUALIFY row_number() OVER (PARTITION BY SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, PLAYER_ID
                             ORDER BY LOADED_AT DESC) = 1
)
SELECT PLAYER_ID,
       CAST(row_number() OVER (PARTITION BY PLAYER_ID ORDER BY SEASON, TEAM_ID, LEAGUE_ID) AS INTEGER) AS season_no,
       SEASON, LEAGUE_ID, TEAM_ID, TEAM_ABBREVIATION, PLAYER_NAME, nullif(AGE, 'NaN'::DOUBLE) AS AGE, GP,
       nullif(MIN, 'NaN'::DOUBLE) AS MIN, nullif(PTS, 'NaN'::DOUBLE) AS PTS, nullif(REB, 'NaN'::DOUBLE) AS REB,
       nullif(AST, 'NaN'::DOUBLE) AS AST
FROM latest
