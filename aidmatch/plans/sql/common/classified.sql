-- with: deliveries
SELECT *, CASE
    WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
    WHEN body IS NULL THEN 'bad_utf8'
    WHEN payload IS NULL THEN 'bad_json'
    WHEN json_type(payload) <> 'OBJECT' THEN 'not_object'
    WHEN NOT list_has_all(json_keys(payload), ['city', 'necessity', 'disponibility']) THEN 'missing_key'
    WHEN json_type(payload, '$.processed') NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_counter'
END AS reason
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS payload
    FROM (SELECT *, try(decode(value)) AS body FROM deliveries)
)
