-- One row per key of the player store: the latest loaded version, NaN as null.
SELECT SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, PLAYER_ID, PLAYER_NAME, TEAM_ID, TEAM_ABBREVIATION,
       nullif(AGE, 'NaN'::DOUBLE) AS AGE, GP,
       nullif(COLUMNS('^(MIN|FGM|FGA|FG_PCT|FG3M|FG3A|FG3_PCT|FTM|FTA|FT_PCT|OREB|DREB|REB|AST|STL|BLK|TOV|PTS|OFF_RATING|DEF_RATING|NET_RATING|AST_PCT|AST_TO|AST_RATIO|OREB_PCT|DREB_PCT|REB_PCT|TM_TOV_PCT|EFG_PCT|TS_PCT|USG_PCT|PACE|PIE)$'), 'NaN'::DOUBLE),
       LOADED_AT
FROM player_stats
QUALIFY row_number() OVER (PARTITION BY SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, PLAYER_ID
                           ORDER BY LOADED_AT DESC) = 1
