-- with: deliveries
SELECT type, message_id, publish_ts, coalesce(octet_length(value), 0) AS byte_count
FROM (SELECT DISTINCT type, message_id, publish_ts, value FROM deliveries)
