-- with: classified
SELECT j.type, f.key AS field,
       CASE WHEN f.type = 'VARCHAR' THEN 'string' WHEN f.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(f.type) END AS kind,
       count(*) AS messages, min(publish_ts) AS first_ts, max(publish_ts) AS last_ts
FROM (FROM classified WHERE json_type(payload) = 'OBJECT') j, json_each(j.payload) f
GROUP BY ALL
