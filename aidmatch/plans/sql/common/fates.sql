-- with: waits settled
SELECT * FROM settled
