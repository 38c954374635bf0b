-- with: calls
SELECT type, entry_id, name, folded FROM calls
