-- Profile keys stored with only one of the two measures.
SELECT 'players' AS entity, LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE, TEAM_ID, PLAYER_ID AS entity_id,
       CASE WHEN min(MEASURE) = 'Base' THEN 'Advanced' ELSE 'Base' END AS missing
FROM player_stats GROUP BY LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE, TEAM_ID, PLAYER_ID
HAVING min(MEASURE) = max(MEASURE) AND min(MEASURE) IN ('Base', 'Advanced')
UNION ALL
SELECT 'teams', LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE, TEAM_ID, TEAM_ID,
       CASE WHEN min(MEASURE) = 'Base' THEN 'Advanced' ELSE 'Base' END
FROM team_stats GROUP BY LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE, TEAM_ID
HAVING min(MEASURE) = max(MEASURE) AND min(MEASURE) IN ('Base', 'Advanced')
