-- with: deliveries
SELECT type, date_trunc('minute', publish_ts) AS window_start, count(*) AS deliveries,
       sum(coalesce(octet_length(value), 0))::BIGINT AS bytes
FROM deliveries
GROUP BY ALL
