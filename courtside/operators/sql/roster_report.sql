-- Every roster as the seventeen-column display table, top scorer first.
WITH latest AS (
  SELECT * FROM player_stats
  WHERE MEASURE IN ('Base', 'Advanced')
  QUALIFY row_number() OVER (PARTITION BY SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, PLAYER_ID
                             ORDER BY LOADED_AT DESC) = 1
), b AS (SELECT * FROM latest WHERE MEASURE = 'Base'),
   a AS (SELECT * FROM latest WHERE MEASURE = 'Advanced'),
p AS (
  SELECT b.LEAGUE_ID, b.SEASON, b.SEASON_TYPE, b.PER_MODE, b.TEAM_ID, b.PLAYER_ID, b.PLAYER_NAME, CASE WHEN isnan(b.AGE) THEN NULL ELSE b.AGE END AS AGE, b.GP,
         CASE WHEN isnan(b.MIN) THEN NULL ELSE b.MIN END AS MIN, CASE WHEN isnan(b.FGM) THEN NULL ELSE b.FGM END AS FGM, CASE WHEN isnan(b.FGA) THEN NULL ELSE b.FGA END AS FGA, CASE WHEN isnan(b.FG_PCT) THEN NULL ELSE b.FG_PCT END AS FG_PCT, CASE WHEN isnan(b.FG3M) THEN NULL ELSE b.FG3M END AS FG3M, CASE WHEN isnan(b.FG3A) THEN NULL ELSE b.FG3A END AS FG3A, CASE WHEN isnan(b.FG3_PCT) THEN NULL ELSE b.FG3_PCT END AS FG3_PCT, CASE WHEN isnan(b.FTM) THEN NULL ELSE b.FTM END AS FTM, CASE WHEN isnan(b.FTA) THEN NULL ELSE b.FTA END AS FTA, CASE WHEN isnan(b.FT_PCT) THEN NULL ELSE b.FT_PCT END AS FT_PCT, CASE WHEN isnan(b.OREB) THEN NULL ELSE b.OREB END AS OREB, CASE WHEN isnan(b.DREB) THEN NULL ELSE b.DREB END AS DREB, CASE WHEN isnan(b.REB) THEN NULL ELSE b.REB END AS REB, CASE WHEN isnan(b.AST) THEN NULL ELSE b.AST END AS AST, CASE WHEN isnan(b.STL) THEN NULL ELSE b.STL END AS STL, CASE WHEN isnan(b.BLK) THEN NULL ELSE b.BLK END AS BLK, CASE WHEN isnan(b.TOV) THEN NULL ELSE b.TOV END AS TOV, CASE WHEN isnan(b.PTS) THEN NULL ELSE b.PTS END AS PTS,
         CASE WHEN isnan(a.OFF_RATING) THEN NULL ELSE a.OFF_RATING END AS OFF_RATING, CASE WHEN isnan(a.DEF_RATING) THEN NULL ELSE a.DEF_RATING END AS DEF_RATING, CASE WHEN isnan(a.NET_RATING) THEN NULL ELSE a.NET_RATING END AS NET_RATING, CASE WHEN isnan(a.TS_PCT) THEN NULL ELSE a.TS_PCT END AS TS_PCT, CASE WHEN isnan(a.USG_PCT) THEN NULL ELSE a.USG_PCT END AS USG_PCT, CASE WHEN isnan(a.PIE) THEN NULL ELSE a.PIE END AS PIE
  FROM b LEFT JOIN a
    ON a.LEAGUE_ID = b.LEAGUE_ID AND a.SEASON = b.SEASON AND a.SEASON_TYPE = b.SEASON_TYPE
   AND a.PER_MODE = b.PER_MODE AND a.TEAM_ID = b.TEAM_ID AND a.PLAYER_ID = b.PLAYER_ID
)
SELECT LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE, TEAM_ID,
       CAST(row_number() OVER (PARTITION BY LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE, TEAM_ID
                               ORDER BY PTS DESC NULLS LAST, PLAYER_ID) AS INTEGER) AS position,
       PLAYER_ID, coalesce(PLAYER_NAME, 'null') AS PLAYER_NAME,
       CASE WHEN AGE IS NULL OR CAST(AGE AS DOUBLE) = 0 THEN '-' WHEN CAST(AGE AS DOUBLE) = floor(CAST(AGE AS DOUBLE)) THEN CAST(CAST(floor(CAST(AGE AS DOUBLE)) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(AGE AS DOUBLE) AS VARCHAR) END AS AGE, CASE WHEN GP IS NULL OR CAST(GP AS DOUBLE) = 0 THEN '-' WHEN CAST(GP AS DOUBLE) = floor(CAST(GP AS DOUBLE)) THEN CAST(CAST(floor(CAST(GP AS DOUBLE)) AS BIGINT) AS VARCHAR) ELSE CAST(CAST(GP AS DOUBLE) AS VARCHAR) END AS GP,
       CASE WHEN MIN IS NULL THEN '-' ELSE (CASE WHEN MIN < 0 THEN '-' ELSE '' END) || printf('%.1f', abs(MIN) + CASE WHEN fmod(abs(MIN) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END AS MIN, CASE WHEN PTS IS NULL THEN '-' ELSE (CASE WHEN PTS < 0 THEN '-' ELSE '' END) || printf('%.1f', abs(PTS) + CASE WHEN fmod(abs(PTS) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END AS PTS, CASE WHEN REB IS NULL THEN '-' ELSE (CASE WHEN REB < 0 THEN '-' ELSE '' END) || printf('%.1f', abs(REB) + CASE WHEN fmod(abs(REB) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END AS REB, CASE WHEN AST IS NULL THEN '-' ELSE (CASE WHEN AST < 0 THEN '-' ELSE '' END) || printf('%.1f', abs(AST) + CASE WHEN fmod(abs(AST) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END AS AST, CASE WHEN STL IS NULL THEN '-' ELSE (CASE WHEN STL < 0 THEN '-' ELSE '' END) || printf('%.1f', abs(STL) + CASE WHEN fmod(abs(STL) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END AS STL, CASE WHEN BLK IS NULL THEN '-' ELSE (CASE WHEN BLK < 0 THEN '-' ELSE '' END) || printf('%.1f', abs(BLK) + CASE WHEN fmod(abs(BLK) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END AS BLK,
       CASE WHEN FG_PCT IS NULL THEN '-' ELSE CASE WHEN (FG_PCT * 100) IS NULL THEN '-' ELSE (CASE WHEN (FG_PCT * 100) < 0 THEN '-' ELSE '' END) || printf('%.1f', abs((FG_PCT * 100)) + CASE WHEN fmod(abs((FG_PCT * 100)) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END || '%' END AS FG_PCT, CASE WHEN FG3_PCT IS NULL THEN '-' ELSE CASE WHEN (FG3_PCT * 100) IS NULL THEN '-' ELSE (CASE WHEN (FG3_PCT * 100) < 0 THEN '-' ELSE '' END) || printf('%.1f', abs((FG3_PCT * 100)) + CASE WHEN fmod(abs((FG3_PCT * 100)) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END || '%' END AS FG3_PCT, CASE WHEN FT_PCT IS NULL THEN '-' ELSE CASE WHEN (FT_PCT * 100) IS NULL THEN '-' ELSE (CASE WHEN (FT_PCT * 100) < 0 THEN '-' ELSE '' END) || printf('%.1f', abs((FT_PCT * 100)) + CASE WHEN fmod(abs((FT_PCT * 100)) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END || '%' END AS FT_PCT, CASE WHEN TS_PCT IS NULL THEN '-' ELSE CASE WHEN (TS_PCT * 100) IS NULL THEN '-' ELSE (CASE WHEN (TS_PCT * 100) < 0 THEN '-' ELSE '' END) || printf('%.1f', abs((TS_PCT * 100)) + CASE WHEN fmod(abs((TS_PCT * 100)) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END || '%' END AS TS_PCT, CASE WHEN USG_PCT IS NULL THEN '-' ELSE CASE WHEN (USG_PCT * 100) IS NULL THEN '-' ELSE (CASE WHEN (USG_PCT * 100) < 0 THEN '-' ELSE '' END) || printf('%.1f', abs((USG_PCT * 100)) + CASE WHEN fmod(abs((USG_PCT * 100)) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END || '%' END AS USG_PCT,
       CASE WHEN OFF_RATING IS NULL THEN '-' ELSE (CASE WHEN OFF_RATING < 0 THEN '-' ELSE '' END) || printf('%.1f', abs(OFF_RATING) + CASE WHEN fmod(abs(OFF_RATING) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END AS OFF_RATING, CASE WHEN DEF_RATING IS NULL THEN '-' ELSE (CASE WHEN DEF_RATING < 0 THEN '-' ELSE '' END) || printf('%.1f', abs(DEF_RATING) + CASE WHEN fmod(abs(DEF_RATING) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END AS DEF_RATING, CASE WHEN NET_RATING IS NULL THEN '-' ELSE (CASE WHEN NET_RATING < 0 THEN '-' ELSE '' END) || printf('%.1f', abs(NET_RATING) + CASE WHEN fmod(abs(NET_RATING) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END AS NET_RATING
FROM p
