-- Distinct seasons of the player table, newest first.
SELECT SEASON, CAST(row_number() OVER (ORDER BY SEASON DESC) AS INTEGER) AS position
FROM (SELECT DISTINCT SEASON FROM player_stats WHERE SEASON IS NOT NULL)
