WITH identities AS (
    SELECT city, string_split(lower(regexp_replace(name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')), '') AS letters,
           right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS number, min(registration_id) AS id
    FROM registrations
    GROUP BY ALL
), usable AS MATERIALIZED (
    SELECT *, [letters[:i - 1] || letters[i + 1:] FOR i IN generate_series(1, len(letters))] AS shortened
    FROM identities
    WHERE letters[1] <> '' AND length(number) = 9
)
SELECT a.id AS first_id, b.id AS second_id, city, 'name' AS differs_in
FROM usable a JOIN usable b USING (city, number)
WHERE a.id < b.id AND (
    list_contains(a.shortened, b.letters) OR list_contains(b.shortened, a.letters)
    OR list_bool_or([both_without[1] = both_without[2] FOR both_without IN list_zip(a.shortened, b.shortened)])
)
UNION ALL
SELECT a.id, b.id, city, 'phone'
FROM usable a JOIN usable b USING (city, letters)
WHERE a.id < b.id AND hamming(a.number, b.number) = 1
