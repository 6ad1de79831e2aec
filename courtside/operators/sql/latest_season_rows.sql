-- Team rows of the team table's latest season, as stored.
SELECT * FROM team_stats WHERE SEASON = (SELECT max(SEASON) FROM team_stats)
