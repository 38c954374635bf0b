-- with: waits
SELECT arrival AS window_start, r.city, r.necessity, r.disponibility, r.name AS affected_name,
       r.phone AS affected_phone, o.name AS volunteer_name, o.phone AS volunteer_phone,
       r.latitude AS affected_latitude, r.longitude AS affected_longitude
FROM waits r JOIN waits o USING (queue, arrival)
WHERE r.type = 'affected' AND o.type = 'volunteer'
