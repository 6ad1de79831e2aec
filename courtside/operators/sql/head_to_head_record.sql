-- All decided games between the two teams of each request.
WITH req AS (
  SELECT DISTINCT request_id, team1_id, team2_id FROM matchup_requests WHERE team1_id <> 0 AND team2_id <> 0
), played AS (
  SELECT DISTINCT GAME_ID, GAME_DATE, HOME_TEAM_ID AS h, AWAY_TEAM_ID AS a, HOME_PTS AS hp, AWAY_PTS AS ap
  FROM games WHERE HOME_PTS <> AWAY_PTS
), met AS (
  SELECT request_id, team1_id, team2_id, GAME_ID, GAME_DATE, h, CASE WHEN hp > ap THEN h ELSE a END AS winner,
         CASE WHEN h = team1_id THEN hp - ap ELSE ap - hp END AS gap
  FROM req LEFT JOIN played ON team1_id <> team2_id AND ((h = team1_id AND a = team2_id) OR (h = team2_id AND a = team1_id))
)
SELECT request_id, count(GAME_ID) AS meetings,
       count(*) FILTER (winner = team1_id) AS team1_wins, count(*) FILTER (winner = team2_id) AS team2_wins,
       count(*) FILTER (winner = team1_id AND h = team1_id) AS team1_home_wins,
       count(*) FILTER (winner = team2_id AND h = team2_id) AS team2_home_wins,
       avg(gap) AS margin, max(GAME_DATE) AS last_date, arg_max(winner, (GAME_DATE, GAME_ID)) AS last_winner_id
FROM met GROUP BY request_id
