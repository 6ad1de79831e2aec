-- Season of each harvest request's UTC date, October rollover.
WITH d AS (
  SELECT run_id, CAST(timezone('UTC', requested_at) AS DATE) AS day FROM harvest_requests
), y AS (
  SELECT run_id, CAST(year(day) - CASE WHEN month(day) < 10 THEN 1 ELSE 0 END AS INTEGER) AS start_year FROM d
)
SELECT run_id, start_year, printf('%d-%02d', start_year, (start_year + 1) % 100) AS SEASON FROM y
