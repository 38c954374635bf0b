-- with: records
SELECT type, message_id, r.processed AS sent, r.processed + 1 AS processed FROM records r
