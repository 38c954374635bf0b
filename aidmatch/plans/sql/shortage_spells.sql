-- with: calls
WITH short AS (
    SELECT city, necessity, created_ts::DATE AS day, sum(if(type = 'affected', 1, -1)) AS deficit
    FROM calls
    WHERE city IS NOT NULL AND necessity IS NOT NULL
    GROUP BY ALL
    HAVING deficit > 0
), starts AS (
    SELECT city, necessity, day AS first_day
    FROM short s
    WHERE NOT EXISTS (FROM short p WHERE p.city = s.city AND p.necessity = s.necessity AND p.day = s.day - 1)
)
SELECT s.city, s.necessity, first_day, max(day) AS last_day, count(*)::INT AS days, sum(deficit)::BIGINT AS total_deficit,
       first(day ORDER BY deficit DESC, day) AS worst_day
FROM short s ASOF JOIN starts t ON s.city = t.city AND s.necessity = t.necessity AND s.day >= t.first_day
GROUP BY ALL
