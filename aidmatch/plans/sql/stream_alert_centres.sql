-- with: alerts
SELECT city, count(*) AS alerts, avg(affected_latitude) AS latitude, avg(affected_longitude) AS longitude,
       min(affected_latitude) AS south, max(affected_latitude) AS north,
       min(affected_longitude) AS west, max(affected_longitude) AS east
FROM alerts
GROUP BY city
