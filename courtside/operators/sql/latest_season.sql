-- Latest season of each stored table.
SELECT 'player_stats' AS "table", (SELECT max(SEASON) FROM player_stats) AS SEASON
UNION ALL
SELECT 'team_stats', (SELECT max(SEASON) FROM team_stats)
