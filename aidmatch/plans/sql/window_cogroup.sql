-- with: waits
SELECT arrival AS window_start, city, necessity, disponibility,
       coalesce(list(message_id ORDER BY message_id) FILTER (type = 'affected'), []) AS request_ids,
       coalesce(list(message_id ORDER BY message_id) FILTER (type = 'volunteer'), []) AS offer_ids
FROM waits
GROUP BY ALL
