-- with: waits
SELECT * REPLACE (w.processed + 1 AS processed), arrival AS window_start,
       if(w.processed + 1 < 7, 'retry', 'expire') AS next_step
FROM waits w
WHERE NOT EXISTS (FROM waits o WHERE o.queue = w.queue AND o.arrival = w.arrival AND o.type <> w.type)
