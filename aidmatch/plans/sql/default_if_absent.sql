-- with: records
SELECT type, field, count(*) AS records, count(*) FILTER (content = '') AS empty, count(*) - count(content) AS "nulls"
FROM (
    SELECT type, unnest(['timestamp', 'name', 'phone', 'category', 'message']) AS field,
           unnest([timestamp, name, phone, category, message]) AS content
    FROM records
)
GROUP BY ALL
