-- with: fates
SELECT type, message_id, city, necessity, disponibility, if(paired, 'matched', 'expired') AS fate, window_start,
       date_diff('minute', arrival, window_start) + 1 AS attempts, partners
FROM fates
