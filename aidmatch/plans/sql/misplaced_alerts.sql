-- with: alerts located
WITH measured AS (
    SELECT a.*, c.city AS other, 2 * 6371 * asin(sqrt(least(1,
        sin(radians(c.latitude - affected_latitude) / 2) ^ 2 + cos(radians(affected_latitude))
        * cos(radians(c.latitude)) * sin(radians(c.longitude - affected_longitude) / 2) ^ 2))) AS km
    FROM (SELECT row_number() OVER () AS alert, * FROM alerts) a LEFT JOIN located c ON true
)
SELECT phone, city, affected_latitude, affected_longitude, min(km) FILTER (other = city) AS own_km,
       first(other ORDER BY km, other) AS nearest_city, min(km) FILTER (other IS NOT NULL) AS nearest_km
FROM measured
GROUP BY alert, phone, city, affected_latitude, affected_longitude
HAVING own_km IS NULL OR own_km > 5
