-- with: records
WITH counts AS (
    SELECT city, time_bucket(INTERVAL 10 MINUTE, publish_ts) AS window_start, count(*) AS requests
    FROM records
    WHERE type = 'affected' AND city IS NOT NULL
    GROUP BY ALL
)
SELECT c.city, c.window_start, c.requests, coalesce(sum(p.requests), 0)::BIGINT AS previous_hour
FROM counts c
LEFT JOIN counts p
    ON p.city = c.city AND p.window_start < c.window_start AND p.window_start >= c.window_start - INTERVAL 1 HOUR
GROUP BY 1, 2, 3
HAVING c.requests >= 5 AND 2 * c.requests > previous_hour
