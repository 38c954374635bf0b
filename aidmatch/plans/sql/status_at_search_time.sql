-- with: fates
SELECT search_id, count(*) FILTER (settled_ts > asked_ts) AS waiting,
       count(*) FILTER (settled_ts <= asked_ts AND paired) AS matched,
       count(*) FILTER (settled_ts <= asked_ts AND NOT paired) AS expired
FROM (SELECT *, make_timestamp(epoch_us(searched_ts)) AS asked_ts FROM phone_searches) s
LEFT JOIN (SELECT *, window_start + INTERVAL 1 MINUTE AS settled_ts FROM fates WHERE phone <> '') f
    ON f.phone = s.phone AND f.publish_ts <= s.asked_ts
GROUP BY search_id
