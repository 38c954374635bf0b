SELECT *, CASE
    WHEN coalesce(phone, '') = '' THEN 'refused'
    WHEN matched_rows > 0 THEN if(unmatched_rows > 0, 'both', 'matched')
    ELSE if(unmatched_rows > 0, 'unmatched', 'neither')
END AS status
FROM (
    SELECT search_id, phone,
           (SELECT count(*) FROM matched_history WHERE nullif(s.phone, '') IN (affected_phone, volunteer_phone)) AS matched_rows,
           (SELECT count(*) FROM unmatched_history u WHERE nullif(s.phone, '') = u.phone) AS unmatched_rows
    FROM phone_searches s
)
