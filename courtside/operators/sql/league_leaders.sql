-- Ten highest scorers of every context.
WITH latest AS (
  SELECT LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE, PLAYER_ID, PLAYER_NAME, TEAM_ID, nullif(PTS, 'NaN'::DOUBLE) AS PTS
  FROM player_stats WHERE MEASURE = 'Base'
  QUALIFY row_number() OVER (PARTITION BY SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, PLAYER_ID
                             ORDER BY LOADED_AT DESC) = 1
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE
                                    ORDER BY PTS DESC, PLAYER_ID) AS INTEGER) AS rank
  FROM latest WHERE PTS IS NOT NULL
)
SELECT LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE, rank, PLAYER_ID, PLAYER_NAME, TEAM_ID, PTS FROM ranked WHERE rank <= 10
