-- with: deliveries
SELECT type, message_id, publish_ts, date_trunc('minute', publish_ts) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end
FROM deliveries
