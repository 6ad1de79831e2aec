-- The player table's latest season and its start year; the year of the
-- latest harvest request date when the table is empty.
SELECT max(SEASON) AS SEASON,
       CAST(coalesce(CAST(split_part(max(SEASON), '-', 1) AS INTEGER),
                     (SELECT year(max(CAST(timezone('UTC', requested_at) AS DATE))) FROM harvest_requests)) AS INTEGER)
         AS start_year
FROM player_stats
