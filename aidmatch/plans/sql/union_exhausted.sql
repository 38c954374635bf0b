-- with: partnerless
SELECT type, timestamp, name, phone, category, message, necessity, city, disponibility, processed,
       latitude AS affected_latitude, longitude AS affected_longitude
FROM partnerless
WHERE processed >= 7
