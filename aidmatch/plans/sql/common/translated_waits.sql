-- with: translated
SELECT *, date_trunc('minute', publish_ts) AS arrival, arrival + to_minutes(greatest(0, 6 - processed)) AS deadline,
       dense_rank() OVER (ORDER BY city, necessity, disponibility) AS queue
FROM translated
