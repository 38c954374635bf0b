-- with: pairs
SELECT if(whole_key, 'matched', 'refused') AS outcome, window_start, city, necessity, disponibility,
       request_message_id, offer_message_id
FROM pairs
UNION ALL
SELECT 'expired', window_start, city, necessity, disponibility,
       if(type = 'affected', message_id, NULL), if(type = 'volunteer', message_id, NULL)
FROM fates
WHERE NOT paired
