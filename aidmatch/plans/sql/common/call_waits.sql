-- with: calls
SELECT entry_id, type, date_trunc('minute', created_ts) AS arrival, arrival + INTERVAL 6 MINUTE AS deadline,
       dense_rank() OVER (ORDER BY city, necessity, disponibility) AS queue
FROM calls
