-- with: records
SELECT type, message_id, publish_ts,
       json_object(
           type || '_id', person_id, 'timestamp', timestamp, 'name', name, 'phone', phone, 'category', category,
           'message', message, 'necessity', necessity, 'city', city, 'disponibility', disponibility,
           'latitude', latitude, 'longitude', longitude, 'processed', processed, 'type', type
       )::VARCHAR AS value
FROM records
