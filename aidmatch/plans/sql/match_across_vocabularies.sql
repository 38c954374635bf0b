-- with: waits=translated_waits settled
SELECT window_start, r.city, r.necessity, r.disponibility, r.message_id AS request_message_id,
       o.message_id AS offer_message_id, r.sent_key <> o.sent_key AS bridged
FROM settled r JOIN settled o USING (city, necessity, disponibility, window_start)
WHERE r.paired AND o.paired AND r.type = 'affected' AND o.type = 'volunteer'
