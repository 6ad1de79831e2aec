-- Sixteen comparison rows per ordered pair of same-league teams per season:
-- values, difference text and the better side. Display text rounds the
-- exact binary value half away from zero (ties nudged past printf's even
-- rounding).
WITH latest AS (
  SELECT * FROM team_stats
  WHERE MEASURE IN ('Base', 'Advanced') AND SEASON_TYPE = 'Regular Season' AND PER_MODE = 'PerGame'
  QUALIFY row_number() OVER (PARTITION BY SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, TEAM_ID
                             ORDER BY LOADED_AT DESC) = 1
), b AS (SELECT * FROM latest WHERE MEASURE = 'Base'),
   a AS (SELECT * FROM latest WHERE MEASURE = 'Advanced'),
rec AS (
  SELECT b.SEASON, b.TEAM_ID,
         CASE WHEN isnan(b.W_PCT) THEN NULL ELSE b.W_PCT END AS W_PCT,
         CASE WHEN isnan(b.PTS) THEN NULL ELSE b.PTS END AS PTS,
         CASE WHEN isnan(b.FG_PCT) THEN NULL ELSE b.FG_PCT END AS FG_PCT,
         CASE WHEN isnan(b.FG3_PCT) THEN NULL ELSE b.FG3_PCT END AS FG3_PCT,
         CASE WHEN isnan(b.FT_PCT) THEN NULL ELSE b.FT_PCT END AS FT_PCT,
         CASE WHEN isnan(b.REB) THEN NULL ELSE b.REB END AS REB,
         CASE WHEN isnan(b.AST) THEN NULL ELSE b.AST END AS AST,
         CASE WHEN isnan(b.STL) THEN NULL ELSE b.STL END AS STL,
         CASE WHEN isnan(b.BLK) THEN NULL ELSE b.BLK END AS BLK,
         CASE WHEN isnan(b.TOV) THEN NULL ELSE b.TOV END AS TOV,
         CASE WHEN isnan(a.OFF_RATING) THEN NULL ELSE a.OFF_RATING END AS OFF_RATING,
         CASE WHEN isnan(a.DEF_RATING) THEN NULL ELSE a.DEF_RATING END AS DEF_RATING,
         CASE WHEN isnan(a.NET_RATING) THEN NULL ELSE a.NET_RATING END AS NET_RATING,
         CASE WHEN isnan(a.TS_PCT) THEN NULL ELSE a.TS_PCT END AS TS_PCT,
         CASE WHEN isnan(a.EFG_PCT) THEN NULL ELSE a.EFG_PCT END AS EFG_PCT,
         CASE WHEN isnan(a.PACE) THEN NULL ELSE a.PACE END AS PACE
  FROM b LEFT JOIN a
    ON a.LEAGUE_ID = b.LEAGUE_ID AND a.SEASON = b.SEASON AND a.SEASON_TYPE = b.SEASON_TYPE
   AND a.PER_MODE = b.PER_MODE AND a.TEAM_ID = b.TEAM_ID
  QUALIFY row_number() OVER (PARTITION BY b.SEASON, b.TEAM_ID ORDER BY b.GP DESC NULLS LAST, b.LEAGUE_ID) = 1
), t AS (
  SELECT DISTINCT SEASON, LEAGUE_ID, TEAM_ID,
         CASE WHEN TEAM_ID BETWEEN 1610612700 AND 1610612799 THEN 'NBA'
              WHEN TEAM_ID BETWEEN 1611661300 AND 1611661399 THEN 'WNBA'
              WHEN TEAM_ID < 1610612700 OR TEAM_ID BETWEEN 1612709800 AND 1612709999 THEN 'International'
         END AS league
  FROM team_stats WHERE MEASURE = 'Base'
), pairs AS (
  SELECT a.SEASON, a.LEAGUE_ID, a.TEAM_ID AS team1_id, b.TEAM_ID AS team2_id
  FROM t a JOIN t b ON a.SEASON = b.SEASON AND a.LEAGUE_ID = b.LEAGUE_ID AND a.league = b.league
  WHERE a.league IS NOT NULL AND a.TEAM_ID <> b.TEAM_ID
), m AS (
  SELECT p.SEASON, p.LEAGUE_ID, p.team1_id, p.team2_id, v.*
  FROM pairs p
  LEFT JOIN rec t1 ON t1.SEASON = p.SEASON AND t1.TEAM_ID = p.team1_id
  LEFT JOIN rec t2 ON t2.SEASON = p.SEASON AND t2.TEAM_ID = p.team2_id,
  LATERAL (VALUES
    (1, 'Win %', 'W_PCT', true, true, t1.W_PCT, t2.W_PCT),
    (2, 'Points Per Game', 'PTS', false, true, t1.PTS, t2.PTS),
    (3, 'Field Goal %', 'FG_PCT', true, true, t1.FG_PCT, t2.FG_PCT),
    (4, '3-Point %', 'FG3_PCT', true, true, t1.FG3_PCT, t2.FG3_PCT),
    (5, 'Free Throw %', 'FT_PCT', true, true, t1.FT_PCT, t2.FT_PCT),
    (6, 'Rebounds', 'REB', false, true, t1.REB, t2.REB),
    (7, 'Assists', 'AST', false, true, t1.AST, t2.AST),
    (8, 'Steals', 'STL', false, true, t1.STL, t2.STL),
    (9, 'Blocks', 'BLK', false, true, t1.BLK, t2.BLK),
    (10, 'Turnovers', 'TOV', false, false, t1.TOV, t2.TOV),
    (11, 'Offensive Rating', 'OFF_RATING', false, true, t1.OFF_RATING, t2.OFF_RATING),
    (12, 'Defensive Rating', 'DEF_RATING', false, false, t1.DEF_RATING, t2.DEF_RATING),
    (13, 'Net Rating', 'NET_RATING', false, true, t1.NET_RATING, t2.NET_RATING),
    (14, 'True Shooting %', 'TS_PCT', true, true, t1.TS_PCT, t2.TS_PCT),
    (15, 'Effective FG %', 'EFG_PCT', true, true, t1.EFG_PCT, t2.EFG_PCT),
    (16, 'Pace', 'PACE', false, true, t1.PACE, t2.PACE)
  ) AS v(metric_no, label, metric, pct, higher, x1, x2)
), shown AS (
  SELECT *, CASE WHEN pct THEN x1 * 100 ELSE x1 END AS s1, CASE WHEN pct THEN x2 * 100 ELSE x2 END AS s2,
         CASE WHEN pct THEN abs(x1 - x2) * 100 ELSE abs(x1 - x2) END AS sd
  FROM m
)
SELECT SEASON, LEAGUE_ID, team1_id, team2_id, CAST(metric_no AS INTEGER) AS metric_no, metric,
       x1 AS team1_value, x2 AS team2_value,
       CASE WHEN x1 IS NULL OR x2 IS NULL THEN '-' ELSE (CASE WHEN x1 - x2 >= 0 THEN '+' ELSE '' END)
            || printf('%.1f', sd + CASE WHEN fmod(sd * 4, 2) = 1 THEN 0.01 ELSE 0 END)
            || CASE WHEN pct THEN '%' ELSE '' END END AS difference,
       coalesce(CASE WHEN higher THEN x1 > x2 ELSE x1 < x2 END, false) AS team1_better,
       coalesce(CASE WHEN higher THEN x2 > x1 ELSE x2 < x1 END, false) AS team2_better
FROM shown
