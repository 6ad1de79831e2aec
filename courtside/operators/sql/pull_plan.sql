-- Every pull of every harvest request, numbered in fetch order.
SELECT r.run_id,
       CAST((y - r.start_year) * 4 + m.i * 2 + e.i + 1 AS INTEGER) AS pull_no,
       e.entity, printf('%d-%02d', y, (y + 1) % 100) AS SEASON,
       r.season_type AS SEASON_TYPE, m.measure AS MEASURE, r.per_mode AS PER_MODE, r.league_id AS LEAGUE_ID
FROM harvest_requests r,
     range(r.start_year, r.end_year + 1) AS yr(y),
     (VALUES (0, 'Base'), (1, 'Advanced')) AS m(i, measure),
     (VALUES (0, 'players'), (1, 'teams')) AS e(i, entity)
WHERE r.end_year >= r.start_year
