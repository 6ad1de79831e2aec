-- One regular-season per-game team profile per season and team: most games,
-- then the smallest league code.
WITH latest AS (
  SELECT * FROM team_stats
  WHERE MEASURE IN ('Base', 'Advanced') AND SEASON_TYPE = 'Regular Season' AND PER_MODE = 'PerGame'
  QUALIFY row_number() OVER (PARTITION BY SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, TEAM_ID
                             ORDER BY LOADED_AT DESC) = 1
), b AS (SELECT * FROM latest WHERE MEASURE = 'Base'),
   a AS (SELECT * FROM latest WHERE MEASURE = 'Advanced'),
profile AS (
  SELECT b.SEASON, b.LEAGUE_ID, b.TEAM_ID, b.TEAM_NAME, b.GP, b.W, b.L,
         nullif(b.W_PCT, 'NaN'::DOUBLE) AS W_PCT, nullif(b.MIN, 'NaN'::DOUBLE) AS MIN,
         nullif(b.FGM, 'NaN'::DOUBLE) AS FGM, nullif(b.FGA, 'NaN'::DOUBLE) AS FGA, nullif(b.FG_PCT, 'NaN'::DOUBLE) AS FG_PCT,
         nullif(b.FG3M, 'NaN'::DOUBLE) AS FG3M, nullif(b.FG3A, 'NaN'::DOUBLE) AS FG3A, nullif(b.FG3_PCT, 'NaN'::DOUBLE) AS FG3_PCT,
         nullif(b.FTM, 'NaN'::DOUBLE) AS FTM, nullif(b.FTA, 'NaN'::DOUBLE) AS FTA, nullif(b.FT_PCT, 'NaN'::DOUBLE) AS FT_PCT,
         nullif(b.OREB, 'NaN'::DOUBLE) AS OREB, nullif(b.DREB, 'NaN'::DOUBLE) AS DREB, nullif(b.REB, 'NaN'::DOUBLE) AS REB,
         nullif(b.AST, 'NaN'::DOUBLE) AS AST, nullif(b.STL, 'NaN'::DOUBLE) AS STL, nullif(b.BLK, 'NaN'::DOUBLE) AS BLK,
         nullif(b.TOV, 'NaN'::DOUBLE) AS TOV, nullif(b.PF, 'NaN'::DOUBLE) AS PF, nullif(b.PTS, 'NaN'::DOUBLE) AS PTS,
         nullif(b.PLUS_MINUS, 'NaN'::DOUBLE) AS PLUS_MINUS,
         nullif(a.OFF_RATING, 'NaN'::DOUBLE) AS OFF_RATING, nullif(a.DEF_RATING, 'NaN'::DOUBLE) AS DEF_RATING,
         nullif(a.NET_RATING, 'NaN'::DOUBLE) AS NET_RATING, nullif(a.AST_PCT, 'NaN'::DOUBLE) AS AST_PCT,
         nullif(a.AST_TO, 'NaN'::DOUBLE) AS AST_TO, nullif(a.OREB_PCT, 'NaN'::DOUBLE) AS OREB_PCT,
         nullif(a.DREB_PCT, 'NaN'::DOUBLE) AS DREB_PCT, nullif(a.REB_PCT, 'NaN'::DOUBLE) AS REB_PCT,
         nullif(a.EFG_PCT, 'NaN'::DOUBLE) AS EFG_PCT, nullif(a.TS_PCT, 'NaN'::DOUBLE) AS TS_PCT,
         nullif(a.PACE, 'NaN'::DOUBLE) AS PACE, nullif(a.PIE, 'NaN'::DOUBLE) AS PIE
  FROM b LEFT JOIN a
    ON a.LEAGUE_ID = b.LEAGUE_ID AND a.SEASON = b.SEASON AND a.SEASON_TYPE = b.SEASON_TYPE
   AND a.PER_MODE = b.PER_MODE AND a.TEAM_ID = b.TEAM_ID
)
SELECT * FROM profile
QUALIFY row_number() OVER (PARTITION BY SEASON, TEAM_ID ORDER BY GP DESC NULLS LAST, LEAGUE_ID) = 1
