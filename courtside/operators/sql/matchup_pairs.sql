-- Ordered pairs of different same-label teams per season and league code.
WITH t AS (
  SELECT DISTINCT SEASON, LEAGUE_ID, TEAM_ID,
         CASE WHEN TEAM_ID BETWEEN 1610612700 AND 1610612799 THEN 'NBA'
              WHEN TEAM_ID BETWEEN 1611661300 AND 1611661399 THEN 'WNBA'
              WHEN TEAM_ID < 1610612700 OR TEAM_ID BETWEEN 1612709800 AND 1612709999 THEN 'International'
         END AS league
  FROM team_stats WHERE MEASURE = 'Base'
)
SELECT a.SEASON, a.LEAGUE_ID, a.league, a.TEAM_ID AS team1_id, b.TEAM_ID AS team2_id
FROM t a JOIN t b ON a.SEASON = b.SEASON AND a.LEAGUE_ID = b.LEAGUE_ID AND a.league = b.league
WHERE a.league IS NOT NULL AND a.TEAM_ID <> b.TEAM_ID
