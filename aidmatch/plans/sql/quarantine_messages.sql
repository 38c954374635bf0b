-- with: classified
SELECT type, message_id, publish_ts, reason, coalesce(octet_length(value), 0) AS byte_count
FROM classified
WHERE reason IS NOT NULL
