-- with: records
SELECT * EXCLUDE (received_ts) FROM records
