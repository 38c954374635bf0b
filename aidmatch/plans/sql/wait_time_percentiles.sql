-- with: fates
SELECT city, necessity, requests, seconds[ceil(requests * 50 / 100)::BIGINT] AS p50_seconds,
       seconds[ceil(requests * 90 / 100)::BIGINT] AS p90_seconds, seconds[ceil(requests * 99 / 100)::BIGINT] AS p99_seconds
FROM (
    SELECT city, necessity, count(*) AS requests,
           list_sort(list((epoch_us(window_start + INTERVAL 1 MINUTE) - epoch_us(publish_ts)) / 1e6)) AS seconds
    FROM fates
    WHERE paired AND type = 'affected'
    GROUP BY ALL
)
