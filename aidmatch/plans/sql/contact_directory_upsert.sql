SELECT user_type, number, registration_id, name, city, disponibility, min(ts) OVER person AS first_ts, ts AS last_ts,
       count(*) OVER person AS submissions
FROM (
    SELECT *, right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS number, make_timestamp(epoch_us(submitted_ts)) AS ts
    FROM registrations
)
WHERE length(number) = 9 AND user_type IN ('Afectado', 'Voluntario')
WINDOW person AS (PARTITION BY user_type, number)
QUALIFY row_number() OVER (person ORDER BY ts DESC, registration_id DESC) = 1
