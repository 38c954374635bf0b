SELECT type, message_id, routing_key, value,
       make_timestamp(epoch_us(publish_ts)) AS publish_ts, make_timestamp(epoch_us(received_ts)) AS received_ts
FROM (SELECT 'affected' AS type, * FROM request_messages UNION ALL SELECT 'volunteer', * FROM offer_messages)
