-- with: calls
SELECT entry_id AS request_id, person_id AS affected_id, timestamp, folded AS name, phone, category, message,
       necessity, city, disponibility,
       if(isfinite(lat_offset), lat_offset, NULL) + if(isfinite(c.latitude), c.latitude, 0) AS latitude,
       if(isfinite(lon_offset), lon_offset, NULL) + if(isfinite(c.longitude), c.longitude, 0) AS longitude,
       0::BIGINT AS processed
FROM calls LEFT JOIN cities c USING (city)
WHERE type = 'affected'
