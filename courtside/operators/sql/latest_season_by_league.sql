-- Each league code's latest season in each table.
SELECT 'player_stats' AS "table", LEAGUE_ID, max(SEASON) AS SEASON FROM player_stats GROUP BY LEAGUE_ID
UNION ALL
SELECT 'team_stats', LEAGUE_ID, max(SEASON) FROM team_stats GROUP BY LEAGUE_ID
