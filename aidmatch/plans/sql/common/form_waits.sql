-- with: validated
SELECT registration_id, if(user_type = 'Afectado', 'affected', 'volunteer') AS type,
       date_trunc('minute', make_timestamp(epoch_us(submitted_ts))) AS arrival, arrival + INTERVAL 6 MINUTE AS deadline,
       dense_rank() OVER (ORDER BY city, necessity_code, lower(disponibility)) AS queue
FROM validated
WHERE reject_reason IS NULL
