-- with: waits
SELECT if(r.type IS NULL OR o.type IS NULL, 'non_matched_' || coalesce(r.type, o.type), 'matched') AS outcome,
       arrival AS window_start, coalesce(r.city, o.city) AS city, coalesce(r.necessity, o.necessity) AS necessity,
       coalesce(r.disponibility, o.disponibility) AS disponibility,
       r.message_id AS request_message_id, o.message_id AS offer_message_id
FROM (FROM waits WHERE type = 'affected') r FULL JOIN (FROM waits WHERE type = 'volunteer') o USING (queue, arrival)
