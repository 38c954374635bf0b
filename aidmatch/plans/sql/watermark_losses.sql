-- with: deliveries
SELECT type, delay_seconds, count(*) AS total_rows,
       count(*) FILTER (mark - to_seconds(delay_seconds) >= date_trunc('minute', publish_ts) + INTERVAL 1 MINUTE) AS lost_rows
FROM (
    SELECT *, max(publish_ts) OVER (
        PARTITION BY type ORDER BY epoch_us(received_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS mark
    FROM deliveries
), (VALUES (0), (60), (600), (3600)) t(delay_seconds)
GROUP BY ALL
