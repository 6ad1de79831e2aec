-- Number text of PTS, MIN and NET_RATING for every clean player row. printf
-- rounds the exact binary value but sends exact ties (odd quarters) to even,
-- so ties are nudged up to round away from zero.
WITH latest AS (
  SELECT SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, PLAYER_ID,
         CASE WHEN isnan(PTS) THEN NULL ELSE PTS END AS PTS, CASE WHEN isnan(MIN) THEN NULL ELSE MIN END AS MIN,
         CASE WHEN isnan(NET_RATING) THEN NULL ELSE NET_RATING END AS NET_RATING
  FROM player_stats
  QUALIFY row_number() OVER (PARTITION BY SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, PLAYER_ID
                             ORDER BY LOADED_AT DESC) = 1
)
SELECT SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, PLAYER_ID,
       CASE WHEN PTS IS NULL THEN '-' ELSE (CASE WHEN PTS < 0 THEN '-' ELSE '' END)
            || printf('%.1f', abs(PTS) + CASE WHEN fmod(abs(PTS) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END AS PTS_text,
       CASE WHEN MIN IS NULL THEN '-' ELSE (CASE WHEN MIN < 0 THEN '-' ELSE '' END)
            || printf('%.1f', abs(MIN) + CASE WHEN fmod(abs(MIN) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END AS MIN_text,
       CASE WHEN NET_RATING IS NULL THEN '-' ELSE (CASE WHEN NET_RATING < 0 THEN '-' ELSE '' END)
            || printf('%.1f', abs(NET_RATING) + CASE WHEN fmod(abs(NET_RATING) * 4, 2) = 1 THEN 0.01 ELSE 0 END) END
         AS NET_RATING_text
FROM latest
