-- with: deliveries
SELECT type, message_id, routing_key, publish_ts, received_ts, coalesce(octet_length(value), 0) AS byte_count,
       md5(value) AS checksum
FROM deliveries
