SELECT city, row_number() OVER (PARTITION BY city ORDER BY people DESC, requests DESC, necessity)::INT AS place,
       necessity, people, requests, requests / sum(requests) OVER (PARTITION BY city) AS share
FROM (
    SELECT city, necessity, count(DISTINCT nullif(phone, '')) AS people, count(*) AS requests
    FROM unmatched_history
    WHERE type = 'affected' AND city IS NOT NULL AND necessity IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 3
