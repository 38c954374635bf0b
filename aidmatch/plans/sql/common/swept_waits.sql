-- with: records
SELECT type, window_seconds, max_attempts, floor(epoch(date_trunc('second', publish_ts)) / window_seconds) AS arrival,
       arrival + greatest(1, max_attempts - processed) - 1 AS deadline,
       dense_rank() OVER (ORDER BY window_seconds, max_attempts, city, necessity, disponibility) AS queue
FROM records, (VALUES (30), (60), (300)) w(window_seconds), (VALUES (1), (7), (15)) a(max_attempts)
