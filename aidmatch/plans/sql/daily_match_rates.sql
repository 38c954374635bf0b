-- with: fates
SELECT publish_ts::DATE AS day, type, city, necessity, count(*) AS records, count(*) FILTER (paired) AS matched,
       count(*) FILTER (paired AND window_start = arrival) AS matched_at_once,
       count(*) FILTER (paired) / count(*) AS match_rate
FROM fates
GROUP BY ALL
