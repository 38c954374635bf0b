-- with: calls
SELECT type, entry_id AS message_id, city AS routing_key, created_ts AS publish_ts, true AS valid FROM calls
