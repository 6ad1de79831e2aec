-- Team card of every regular-season per-game team record: name, record and
-- eight figures as display text (exact binary value, halves away from zero).
WITH latest AS (
  SELECT * FROM team_stats
  WHERE MEASURE IN ('Base', 'Advanced') AND SEASON_TYPE = 'Regular Season' AND PER_MODE = 'PerGame'
  QUALIFY row_number() OVER (PARTITION BY SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, TEAM_ID
                             ORDER BY LOADED_AT DESC) = 1
), b AS (SELECT * FROM latest WHERE MEASURE = 'Base'),
   a AS (SELECT * FROM latest WHERE MEASURE = 'Advanced'),
rec AS (
  SELECT b.SEASON, b.TEAM_ID, b.TEAM_NAME, b.W, b.L, CASE WHEN isnan(b.W_PCT) THEN NULL ELSE b.W_PCT END AS W_PCT, CASE WHEN isnan(b.PTS) THEN NULL ELSE b.PTS END AS PTS, CASE WHEN isnan(b.FG_PCT) THEN NULL ELSE b.FG_PCT END AS FG_PCT,
         CASE WHEN isnan(b.FG3_PCT) THEN NULL ELSE b.FG3_PCT END AS FG3_PCT, CASE WHEN isnan(a.OFF_RATING) THEN NULL ELSE a.OFF_RATING END AS OFF_RATING, CASE WHEN isnan(a.DEF_RATING) THEN NULL ELSE a.DEF_RATING END AS DEF_RATING, CASE WHEN isnan(b.REB) THEN NULL ELSE b.REB END AS REB,
         CASE WHEN isnan(b.STL) THEN NULL ELSE b.STL END AS STL, CASE WHEN isnan(b.BLK) THEN NULL ELSE b.BLK END AS BLK
  FROM b LEFT JOIN a
    ON a.LEAGUE_ID = b.LEAGUE_ID AND a.SEASON = b.SEASON AND a.SEASON_TYPE = b.SEASON_TYPE
   AND a.PER_MODE = b.PER_MODE AND a.TEAM_ID = b.TEAM_ID
  QUALIFY row_number() OVER (PARTITION BY b.SEASON, b.TEAM_ID ORDER BY b.GP DESC NULLS LAST, b.LEAGUE_ID) = 1
)
SELECT SEASON, TEAM_ID, coalesce(TEAM_NAME, 'null') AS name,
       coalesce(CAST(W AS VARCHAR), 'null') || '-' || coalesce(CAST(L AS VARCHAR), 'null') || ' (' || CASE WHEN W_PCT IS NULL THEN '-' ELSE CASE WHEN (W_PCT * 100) IS NULL THEN '-' ELSE (CASE WHEN (W_PCT * 100) < 0 THEN '-' ELSE '' END) || printf('%.1f', abs((W_PCT * 100)) + CASE WHEN fmod(abs((W_PCT * 100)) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END || '%' END || ')' AS record,
       CASE WHEN PTS IS NULL THEN '-' ELSE (CASE WHEN PTS < 0 THEN '-' ELSE '' END) || printf('%.1f', abs(PTS) + CASE WHEN fmod(abs(PTS) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END AS PTS, CASE WHEN FG_PCT IS NULL THEN '-' ELSE CASE WHEN (FG_PCT * 100) IS NULL THEN '-' ELSE (CASE WHEN (FG_PCT * 100) < 0 THEN '-' ELSE '' END) || printf('%.1f', abs((FG_PCT * 100)) + CASE WHEN fmod(abs((FG_PCT * 100)) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END || '%' END AS FG_PCT, CASE WHEN FG3_PCT IS NULL THEN '-' ELSE CASE WHEN (FG3_PCT * 100) IS NULL THEN '-' ELSE (CASE WHEN (FG3_PCT * 100) < 0 THEN '-' ELSE '' END) || printf('%.1f', abs((FG3_PCT * 100)) + CASE WHEN fmod(abs((FG3_PCT * 100)) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END || '%' END AS FG3_PCT,
       CASE WHEN OFF_RATING IS NULL THEN '-' ELSE (CASE WHEN OFF_RATING < 0 THEN '-' ELSE '' END) || printf('%.1f', abs(OFF_RATING) + CASE WHEN fmod(abs(OFF_RATING) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END AS OFF_RATING, CASE WHEN DEF_RATING IS NULL THEN '-' ELSE (CASE WHEN DEF_RATING < 0 THEN '-' ELSE '' END) || printf('%.1f', abs(DEF_RATING) + CASE WHEN fmod(abs(DEF_RATING) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END AS DEF_RATING, CASE WHEN REB IS NULL THEN '-' ELSE (CASE WHEN REB < 0 THEN '-' ELSE '' END) || printf('%.1f', abs(REB) + CASE WHEN fmod(abs(REB) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END AS REB,
       CASE WHEN STL IS NULL THEN '-' ELSE (CASE WHEN STL < 0 THEN '-' ELSE '' END) || printf('%.1f', abs(STL) + CASE WHEN fmod(abs(STL) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END AS STL, CASE WHEN BLK IS NULL THEN '-' ELSE (CASE WHEN BLK < 0 THEN '-' ELSE '' END) || printf('%.1f', abs(BLK) + CASE WHEN fmod(abs(BLK) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END AS BLK
FROM rec
