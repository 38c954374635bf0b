-- with: calls
SELECT type, entry_id, created_ts, timestamp FROM calls
