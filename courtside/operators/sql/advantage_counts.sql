-- Per valid matchup request: metrics where each side is better, equal, or
-- has a null value, over the sixteen matchup metrics.
WITH latest AS (
  SELECT * FROM team_stats
  WHERE MEASURE IN ('Base', 'Advanced') AND SEASON_TYPE = 'Regular Season' AND PER_MODE = 'PerGame'
  QUALIFY row_number() OVER (PARTITION BY SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, TEAM_ID
                             ORDER BY LOADED_AT DESC) = 1
), b AS (SELECT * FROM latest WHERE MEASURE = 'Base'),
   a AS (SELECT * FROM latest WHERE MEASURE = 'Advanced'),
rec AS (
  SELECT b.SEASON, b.TEAM_ID,
         nullif(b.W_PCT, 'NaN'::DOUBLE) AS W_PCT, nullif(b.PTS, 'NaN'::DOUBLE) AS PTS,
         nullif(b.FG_PCT, 'NaN'::DOUBLE) AS FG_PCT, nullif(b.FG3_PCT, 'NaN'::DOUBLE) AS FG3_PCT,
         nullif(b.FT_PCT, 'NaN'::DOUBLE) AS FT_PCT, nullif(b.REB, 'NaN'::DOUBLE) AS REB,
         nullif(b.AST, 'NaN'::DOUBLE) AS AST, nullif(b.STL, 'NaN'::DOUBLE) AS STL,
         nullif(b.BLK, 'NaN'::DOUBLE) AS BLK, nullif(b.TOV, 'NaN'::DOUBLE) AS TOV,
         nullif(a.OFF_RATING, 'NaN'::DOUBLE) AS OFF_RATING, nullif(a.DEF_RATING, 'NaN'::DOUBLE) AS DEF_RATING,
         nullif(a.NET_RATING, 'NaN'::DOUBLE) AS NET_RATING, nullif(a.TS_PCT, 'NaN'::DOUBLE) AS TS_PCT,
         nullif(a.EFG_PCT, 'NaN'::DOUBLE) AS EFG_PCT, nullif(a.PACE, 'NaN'::DOUBLE) AS PACE
  FROM b LEFT JOIN a
    ON a.LEAGUE_ID = b.LEAGUE_ID AND a.SEASON = b.SEASON AND a.SEASON_TYPE = b.SEASON_TYPE
   AND a.PER_MODE = b.PER_MODE AND a.TEAM_ID = b.TEAM_ID
  QUALIFY row_number() OVER (PARTITION BY b.SEASON, b.TEAM_ID ORDER BY b.GP DESC NULLS LAST, b.LEAGUE_ID) = 1
), req AS (
  SELECT request_id, team1_id, team2_id,
         CASE WHEN season IS NULL OR season = '' THEN (SELECT max(SEASON) FROM team_stats) ELSE season END AS season
  FROM (SELECT DISTINCT * FROM matchup_requests)
  WHERE team1_id IS NOT NULL AND team2_id IS NOT NULL AND team1_id <> 0 AND team2_id <> 0
), m AS (
  SELECT r.request_id, r.season, v.metric_no, v.higher, v.x1, v.x2
  FROM req r
  LEFT JOIN rec t1 ON t1.SEASON = r.season AND t1.TEAM_ID = r.team1_id
  LEFT JOIN rec t2 ON t2.SEASON = r.season AND t2.TEAM_ID = r.team2_id,
  LATERAL (VALUES
    (1, true, t1.W_PCT, t2.W_PCT), (2, true, t1.PTS, t2.PTS), (3, true, t1.FG_PCT, t2.FG_PCT),
    (4, true, t1.FG3_PCT, t2.FG3_PCT), (5, true, t1.FT_PCT, t2.FT_PCT), (6, true, t1.REB, t2.REB),
    (7, true, t1.AST, t2.AST), (8, true, t1.STL, t2.STL), (9, true, t1.BLK, t2.BLK), (10, false, t1.TOV, t2.TOV),
    (11, true, t1.OFF_RATING, t2.OFF_RATING), (12, false, t1.DEF_RATING, t2.DEF_RATING),
    (13, true, t1.NET_RATING, t2.NET_RATING), (14, true, t1.TS_PCT, t2.TS_PCT), (15, true, t1.EFG_PCT, t2.EFG_PCT),
    (16, true, t1.PACE, t2.PACE)) AS v(metric_no, higher, x1, x2)
)
SELECT request_id, season,
       CAST(count(*) FILTER (WHERE x1 IS NOT NULL AND x2 IS NOT NULL
                               AND ((higher AND x1 > x2) OR (NOT higher AND x1 < x2))) AS INTEGER) AS team1_better,
       CAST(count(*) FILTER (WHERE x1 IS NOT NULL AND x2 IS NOT NULL
                               AND ((higher AND x2 > x1) OR (NOT higher AND x2 < x1))) AS INTEGER) AS team2_better,
       CAST(count(*) FILTER (WHERE x1 = x2) AS INTEGER) AS even,
       CAST(count(*) FILTER (WHERE x1 IS NULL OR x2 IS NULL) AS INTEGER) AS missing
FROM m GROUP BY request_id, season
