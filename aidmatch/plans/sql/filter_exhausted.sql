-- with: partnerless
SELECT type, message_id, window_start, city, necessity, disponibility, processed FROM partnerless WHERE processed >= 7
