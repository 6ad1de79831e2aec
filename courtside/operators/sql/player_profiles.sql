-- Player profiles: latest Base row per key with six Advanced ratings of the
-- latest Advanced row of the same context, team and player.
WITH latest AS (
  SELECT * FROM player_stats
  WHERE MEASURE IN ('Base', 'Advanced')
  QUALIFY row_number() OVER (PARTITION BY SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, PLAYER_ID
                             ORDER BY LOADED_AT DESC) = 1
), b AS (SELECT * FROM latest WHERE MEASURE = 'Base'),
   a AS (SELECT * FROM latest WHERE MEASURE = 'Advanced')
SELECT b.LEAGUE_ID, b.SEASON, b.SEASON_TYPE, b.PER_MODE, b.TEAM_ID, b.PLAYER_ID, b.PLAYER_NAME, b.TEAM_ABBREVIATION,
       nullif(b.AGE, 'NaN'::DOUBLE) AS AGE, b.GP, nullif(b.MIN, 'NaN'::DOUBLE) AS MIN,
       nullif(b.FGM, 'NaN'::DOUBLE) AS FGM, nullif(b.FGA, 'NaN'::DOUBLE) AS FGA, nullif(b.FG_PCT, 'NaN'::DOUBLE) AS FG_PCT,
       nullif(b.FG3M, 'NaN'::DOUBLE) AS FG3M, nullif(b.FG3A, 'NaN'::DOUBLE) AS FG3A, nullif(b.FG3_PCT, 'NaN'::DOUBLE) AS FG3_PCT,
       nullif(b.FTM, 'NaN'::DOUBLE) AS FTM, nullif(b.FTA, 'NaN'::DOUBLE) AS FTA, nullif(b.FT_PCT, 'NaN'::DOUBLE) AS FT_PCT,
       nullif(b.OREB, 'NaN'::DOUBLE) AS OREB, nullif(b.DREB, 'NaN'::DOUBLE) AS DREB, nullif(b.REB, 'NaN'::DOUBLE) AS REB,
       nullif(b.AST, 'NaN'::DOUBLE) AS AST, nullif(b.STL, 'NaN'::DOUBLE) AS STL, nullif(b.BLK, 'NaN'::DOUBLE) AS BLK,
       nullif(b.TOV, 'NaN'::DOUBLE) AS TOV, nullif(b.PTS, 'NaN'::DOUBLE) AS PTS,
       nullif(a.OFF_RATING, 'NaN'::DOUBLE) AS OFF_RATING, nullif(a.DEF_RATING, 'NaN'::DOUBLE) AS DEF_RATING,
       nullif(a.NET_RATING, 'NaN'::DOUBLE) AS NET_RATING, nullif(a.TS_PCT, 'NaN'::DOUBLE) AS TS_PCT,
       nullif(a.USG_PCT, 'NaN'::DOUBLE) AS USG_PCT, nullif(a.PIE, 'NaN'::DOUBLE) AS PIE
FROM b LEFT JOIN a
  ON a.LEAGUE_ID = b.LEAGUE_ID AND a.SEASON = b.SEASON AND a.SEASON_TYPE = b.SEASON_TYPE
 AND a.PER_MODE = b.PER_MODE AND a.TEAM_ID = b.TEAM_ID AND a.PLAYER_ID = b.PLAYER_ID
