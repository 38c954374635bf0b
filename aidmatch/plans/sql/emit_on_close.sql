-- with: classified
SELECT type, window_start, count(*) FILTER (in_time AND reason IS NULL) AS usable,
       count(*) FILTER (in_time AND reason IS NOT NULL) AS invalid, count(*) FILTER (NOT in_time) AS late
FROM (
    SELECT *, date_trunc('minute', publish_ts) AS window_start, received_ts < window_start + INTERVAL 1 MINUTE AS in_time
    FROM classified
)
GROUP BY ALL
