-- with: fates
SELECT r.window_start, r.city, r.necessity, r.disponibility,
       r.city IS NOT NULL AND r.necessity IS NOT NULL AND r.disponibility IS NOT NULL AS whole_key,
       r.message_id AS request_message_id, o.message_id AS offer_message_id,
       r.name AS affected_name, r.phone AS affected_phone, o.name AS volunteer_name, o.phone AS volunteer_phone,
       r.latitude AS affected_latitude, r.longitude AS affected_longitude
FROM fates r JOIN fates o USING (queue, window_start)
WHERE r.paired AND o.paired AND r.type = 'affected' AND o.type = 'volunteer'
