-- Distinct players and teams with Base rows per context.
SELECT LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE,
       count(DISTINCT PLAYER_ID) AS players, count(DISTINCT TEAM_ID) AS teams
FROM player_stats WHERE MEASURE = 'Base'
GROUP BY LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE
