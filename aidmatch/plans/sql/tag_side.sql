-- with: records
SELECT type, message_id, person_id FROM records
