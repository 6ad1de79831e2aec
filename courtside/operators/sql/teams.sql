-- Team list of every league value asked for in roster requests.
WITH candidates AS (
  SELECT DISTINCT TEAM_ID, TEAM_NAME,
         CASE WHEN TEAM_ID BETWEEN 1610612700 AND 1610612799 THEN 'NBA'
              WHEN TEAM_ID BETWEEN 1611661300 AND 1611661399 THEN 'WNBA'
              WHEN TEAM_ID < 1610612700 OR TEAM_ID BETWEEN 1612709800 AND 1612709999 THEN 'International'
         END AS label
  FROM team_stats
  WHERE MEASURE = 'Base' AND SEASON = (SELECT max(SEASON) FROM team_stats)
), leagues AS (
  SELECT DISTINCT league FROM roster_requests
), matched AS (
  SELECT l.league, c.TEAM_ID, c.TEAM_NAME
  FROM leagues l JOIN candidates c
    ON CASE WHEN coalesce(l.league, 'NBA') IN ('NBA', 'WNBA', 'International')
            THEN c.label IS NOT DISTINCT FROM coalesce(l.league, 'NBA') AND c.label IS NOT NULL
            ELSE TRUE END
)
SELECT league, TEAM_ID, TEAM_NAME,
       CAST(row_number() OVER (PARTITION BY league ORDER BY TEAM_NAME ASC NULLS LAST, TEAM_ID) AS INTEGER) AS position
FROM matched
