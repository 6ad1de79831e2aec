-- League label of every stored team id, by id range.
SELECT TEAM_ID,
       CASE WHEN TEAM_ID BETWEEN 1610612700 AND 1610612799 THEN 'NBA'
            WHEN TEAM_ID BETWEEN 1611661300 AND 1611661399 THEN 'WNBA'
            WHEN TEAM_ID < 1610612700 OR TEAM_ID BETWEEN 1612709800 AND 1612709999 THEN 'International'
       END AS league
FROM (SELECT TEAM_ID FROM team_stats UNION SELECT TEAM_ID FROM player_stats)
