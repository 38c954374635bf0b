-- with: fates
SELECT type, timestamp, name, phone, category, message, necessity, city, disponibility,
       greatest(7, processed + 1) AS processed, latitude AS affected_latitude, longitude AS affected_longitude
FROM fates
WHERE NOT paired
