-- Season-over-season change of each team's record.
WITH latest AS (
  SELECT * FROM team_stats
  WHERE MEASURE IN ('Base', 'Advanced') AND SEASON_TYPE = 'Regular Season' AND PER_MODE = 'PerGame'
  QUALIFY row_number() OVER (PARTITION BY SEASON, SEASON_TYPE, MEASURE, PER_MODE, LEAGUE_ID, TEAM_ID
                             ORDER BY LOADED_AT DESC) = 1
), b AS (SELECT * FROM latest WHERE MEASURE = 'Base'),
   a AS (SELECT * FROM latest WHERE MEASURE = 'Advanced'),
rec AS (
  SELECT b.TEAM_ID, b.SEASON, nullif(b.W_PCT, 'NaN'::DOUBLE) AS W_PCT, nullif(b.PTS, 'NaN'::DOUBLE) AS PTS,
         nullif(a.NET_RATING, 'NaN'::DOUBLE) AS NET_RATING, nullif(a.PACE, 'NaN'::DOUBLE) AS PACE
  FROM b LEFT JOIN a
    ON a.LEAGUE_ID = b.LEAGUE_ID AND a.SEASON = b.SEASON AND a.SEASON_TYPE = b.SEASON_TYPE
   AND a.PER_MODE = b.PER_MODE AND a.TEAM_ID = b.TEAM_ID
  QUALIFY row_number() OVER (PARTITION BY b.SEASON, b.TEAM_ID ORDER BY b.GP DESC NULLS LAST, b.LEAGUE_ID) = 1
)
SELECT TEAM_ID, SEASON, lag(SEASON) OVER w AS prev_season,
       W_PCT, W_PCT - lag(W_PCT) OVER w AS W_PCT_change,
       PTS, PTS - lag(PTS) OVER w AS PTS_change,
       NET_RATING, NET_RATING - lag(NET_RATING) OVER w AS NET_RATING_change,
       PACE, PACE - lag(PACE) OVER w AS PACE_change
FROM rec WINDOW w AS (PARTITION BY TEAM_ID ORDER BY SEASON)
