-- with: records
SELECT time_bucket(INTERVAL 15 MINUTE, publish_ts) - to_minutes(back) AS window_start, city, necessity,
       count(*) FILTER (type = 'affected') AS requests, count(*) FILTER (type = 'volunteer') AS offers,
       requests - offers AS gap
FROM records, range(0, 60, 15) t(back)
GROUP BY 1, 2, 3
