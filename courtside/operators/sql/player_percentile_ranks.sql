-- Points rank and percentile of every player profile within its context.
WITH latest AS (
  SELECT LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE, PLAYER_ID, nullif(PTS, 'NaN'::DOUBLE) AS PTS
  FROM player_stats WHERE MEASURE = 'Base'
  QUALIFY row_number() OVER (PARTITION BY SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, PLAYER_ID
                             ORDER BY LOADED_AT DESC) = 1
), r AS (
  SELECT *,
         CASE WHEN PTS IS NOT NULL THEN CAST(rank() OVER (PARTITION BY LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE,
                                                          PTS IS NULL ORDER BY PTS DESC) AS INTEGER) END AS pts_rank,
         count(PTS) OVER (PARTITION BY LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE) AS n
  FROM latest
)
SELECT LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE, PLAYER_ID, PTS, pts_rank,
       CASE WHEN pts_rank IS NULL THEN NULL WHEN n = 1 THEN 1.0 ELSE (n - pts_rank) / (n - 1) END AS pts_percentile
FROM r
