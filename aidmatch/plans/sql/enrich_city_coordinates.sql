SELECT name, phone, necessity, u.city, if(found, c.latitude, 0) AS latitude, if(found, c.longitude, 0) AS longitude,
       coalesce(found, false) AS found
FROM (
    SELECT *, (SELECT min(c.city) FROM cities c WHERE h.city IN (c.city, c.form_label)) AS meant
    FROM unmatched_history h
    WHERE type = 'affected' AND (affected_latitude IS NULL OR affected_longitude IS NULL)
) u
LEFT JOIN (SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AS found FROM cities) c ON c.city = u.meant
