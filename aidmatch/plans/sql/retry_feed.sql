-- with: fates
SELECT type, message_id, arrival + to_minutes(waited) AS retry_ts, city, necessity, disponibility,
       f.processed + waited AS processed,
       json_object(
           type || '_id', person_id, 'timestamp', timestamp, 'name', name, 'phone', phone, 'category', category,
           'message', message, 'necessity', necessity, 'city', city, 'disponibility', disponibility,
           'latitude', latitude, 'longitude', longitude, 'processed', f.processed + waited, 'type', type
       )::VARCHAR AS value
FROM (SELECT *, unnest(generate_series(1, date_diff('minute', arrival, window_start))) AS waited FROM fates) f
