-- with: calls
SELECT type, entry_id, person_id, phone FROM calls
