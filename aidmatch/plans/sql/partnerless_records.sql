-- with: partnerless
SELECT type, message_id, window_start, city, necessity, disponibility, processed, next_step FROM partnerless
