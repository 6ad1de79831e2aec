-- Each league label's teams in that label's own latest season.
WITH t AS (
  SELECT CASE WHEN TEAM_ID BETWEEN 1610612700 AND 1610612799 THEN 'NBA'
              WHEN TEAM_ID BETWEEN 1611661300 AND 1611661399 THEN 'WNBA'
              WHEN TEAM_ID < 1610612700 OR TEAM_ID BETWEEN 1612709800 AND 1612709999 THEN 'International'
         END AS league, SEASON, TEAM_ID, TEAM_NAME
  FROM team_stats WHERE MEASURE = 'Base'
), latest AS (
  SELECT league, max(SEASON) AS SEASON FROM t WHERE league IS NOT NULL GROUP BY league
), d AS (
  SELECT DISTINCT t.league, t.SEASON, t.TEAM_ID, t.TEAM_NAME FROM t JOIN latest USING (league, SEASON)
)
SELECT league, SEASON, TEAM_ID, TEAM_NAME,
       CAST(row_number() OVER (PARTITION BY league ORDER BY TEAM_NAME ASC NULLS LAST, TEAM_ID) AS INTEGER) AS position
FROM d
