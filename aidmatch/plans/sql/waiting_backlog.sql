-- with: fates
WITH minutes AS (
    SELECT type, city, unnest(generate_series(arrival, window_start, INTERVAL 1 MINUTE)) AS minute_start FROM fates
), backlogs AS (
    SELECT type, city, minute_start, count(*) AS waiting FROM minutes GROUP BY ALL
)
SELECT type, city, date_trunc('hour', minute_start) AS hour_start, max(waiting) AS peak_waiting,
       first(minute_start ORDER BY waiting DESC, minute_start) AS peak_minute, sum(waiting)::BIGINT AS record_minutes
FROM backlogs
GROUP BY ALL
