-- Percent text of four fractions for every clean player row: number text of
-- value * 100, then '%'.
WITH latest AS (
  SELECT SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, PLAYER_ID,
         CASE WHEN isnan(FG_PCT) THEN NULL ELSE FG_PCT * 100 END AS a, CASE WHEN isnan(FG3_PCT) THEN NULL ELSE FG3_PCT * 100 END AS b,
         CASE WHEN isnan(TS_PCT) THEN NULL ELSE TS_PCT * 100 END AS c, CASE WHEN isnan(USG_PCT) THEN NULL ELSE USG_PCT * 100 END AS d
  FROM player_stats
  QUALIFY row_number() OVER (PARTITION BY SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, PLAYER_ID
                             ORDER BY LOADED_AT DESC) = 1
)
SELECT SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, PLAYER_ID,
       CASE WHEN a IS NULL THEN '-' ELSE (CASE WHEN a < 0 THEN '-' ELSE '' END)
            || printf('%.1f', abs(a) + CASE WHEN fmod(abs(a) * 4, 2) = 1 THEN 0.01 ELSE 0 END) || '%' END AS FG_PCT_text,
       CASE WHEN b IS NULL THEN '-' ELSE (CASE WHEN b < 0 THEN '-' ELSE '' END)
            || printf('%.1f', abs(b) + CASE WHEN fmod(abs(b) * 4, 2) = 1 THEN 0.01 ELSE 0 END) || '%' END AS FG3_PCT_text,
       CASE WHEN c IS NULL THEN '-' ELSE (CASE WHEN c < 0 THEN '-' ELSE '' END)
            || printf('%.1f', abs(c) + CASE WHEN fmod(abs(c) * 4, 2) = 1 THEN 0.01 ELSE 0 END) || '%' END AS TS_PCT_text,
       CASE WHEN d IS NULL THEN '-' ELSE (CASE WHEN d < 0 THEN '-' ELSE '' END)
            || printf('%.1f', abs(d) + CASE WHEN fmod(abs(d) * 4, 2) = 1 THEN 0.01 ELSE 0 END) || '%' END AS USG_PCT_text
FROM latest
