-- Position of every player profile in its roster, top scorer first.
WITH latest AS (
  SELECT * FROM player_stats WHERE MEASURE = 'Base'
  QUALIFY row_number() OVER (PARTITION BY SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, PLAYER_ID
                             ORDER BY LOADED_AT DESC) = 1
)
SELECT LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE, TEAM_ID, PLAYER_ID, nullif(PTS, 'NaN'::DOUBLE) AS PTS,
       CAST(row_number() OVER (PARTITION BY LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE, TEAM_ID
                               ORDER BY nullif(PTS, 'NaN'::DOUBLE) DESC NULLS LAST, PLAYER_ID) AS INTEGER) AS position
FROM latest
