-- Teams of every context ranked by winning percentage.
WITH latest AS (
  SELECT LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE, TEAM_ID, TEAM_NAME, W, L, nullif(W_PCT, 'NaN'::DOUBLE) AS W_PCT
  FROM team_stats WHERE MEASURE = 'Base'
  QUALIFY row_number() OVER (PARTITION BY SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, TEAM_ID
                             ORDER BY LOADED_AT DESC) = 1
)
SELECT LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE,
       CAST(row_number() OVER (PARTITION BY LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE
                               ORDER BY W_PCT DESC NULLS LAST, W DESC NULLS LAST, TEAM_ID) AS INTEGER) AS rank,
       TEAM_ID, TEAM_NAME, W, L, W_PCT
FROM latest
