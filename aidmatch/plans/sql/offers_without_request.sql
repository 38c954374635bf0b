-- with: partnerless
SELECT message_id, window_start, city, necessity, disponibility, processed, next_step
FROM partnerless
WHERE type = 'volunteer'
