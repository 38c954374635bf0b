-- with: calls
SELECT entry_id AS offer_id, person_id AS volunteer_id, timestamp, folded AS name, phone, category, message,
       necessity, city, disponibility, 0::BIGINT AS processed
FROM calls
WHERE type = 'volunteer'
