-- with: classified
SELECT type, message_id, publish_ts, received_ts,
       if(json_exists(payload, '$.' || type || '_id'), payload ->> ('$.' || type || '_id'), '') AS person_id,
       if(json_exists(payload, '$.timestamp'), payload ->> '$.timestamp', '') AS timestamp,
       if(json_exists(payload, '$.name'), payload ->> '$.name', '') AS name,
       if(json_exists(payload, '$.phone'), payload ->> '$.phone', '') AS phone,
       if(json_exists(payload, '$.category'), payload ->> '$.category', '') AS category,
       if(json_exists(payload, '$.message'), payload ->> '$.message', '') AS message,
       payload ->> '$.necessity' AS necessity,
       payload ->> '$.city' AS city,
       payload ->> '$.disponibility' AS disponibility,
       if(json_type(payload, '$.latitude') <> 'VARCHAR', try_cast(payload ->> '$.latitude' AS DOUBLE), NULL) AS latitude,
       if(json_type(payload, '$.longitude') <> 'VARCHAR', try_cast(payload ->> '$.longitude' AS DOUBLE), NULL) AS longitude,
       coalesce(try_cast(payload ->> '$.processed' AS BIGINT), 0) AS processed
FROM classified
WHERE reason IS NULL
