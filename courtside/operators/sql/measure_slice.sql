-- Latest Advanced row of every player key, Advanced columns only.
SELECT LEAGUE_ID, SEASON, SEASON_TYPE, PER_MODE, TEAM_ID, PLAYER_ID,
       nullif(COLUMNS('^(OFF_RATING|DEF_RATING|NET_RATING|AST_PCT|AST_TO|AST_RATIO|OREB_PCT|DREB_PCT|REB_PCT|TM_TOV_PCT|EFG_PCT|TS_PCT|USG_PCT|PACE|PIE)$'), 'NaN'::DOUBLE)
FROM player_stats WHERE MEASURE = 'Advanced'
QUALIFY row_number() OVER (PARTITION BY SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, PLAYER_ID
                           ORDER BY LOADED_AT DESC) = 1
