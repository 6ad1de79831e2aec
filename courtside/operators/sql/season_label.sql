-- Label of every start or end year named by a harvest request.
SELECT year, printf('%d-%02d', year, (year + 1) % 100) AS SEASON
FROM (SELECT start_year AS year FROM harvest_requests UNION SELECT end_year FROM harvest_requests)
WHERE year IS NOT NULL
