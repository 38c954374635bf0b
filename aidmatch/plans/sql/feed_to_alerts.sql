-- with: shaped_requests waits=call_waits settled
SELECT type, timestamp, name, phone, category, message, necessity, city, disponibility, 7::BIGINT AS processed,
       latitude AS affected_latitude, longitude AS affected_longitude
FROM settled JOIN shaped_requests ON request_id = entry_id
WHERE type = 'affected' AND NOT paired AND latitude IS NOT NULL AND longitude IS NOT NULL
