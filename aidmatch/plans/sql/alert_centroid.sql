SELECT count(*) AS alerts, avg(affected_latitude) FILTER (NOT isnan(affected_latitude)) AS latitude,
       avg(affected_longitude) FILTER (NOT isnan(affected_longitude)) AS longitude
FROM unmatched_history
WHERE affected_latitude IS NOT NULL AND affected_longitude IS NOT NULL
HAVING count(*) > 0
