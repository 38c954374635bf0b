-- with: records
WITH marked AS (
    SELECT *, publish_ts > lag(publish_ts) OVER (PARTITION BY type, phone ORDER BY publish_ts) + INTERVAL 420 SECOND AS opens
    FROM records
    WHERE phone <> ''
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY type, phone ORDER BY publish_ts) AS burst FROM marked
)
SELECT type, phone, min(publish_ts) AS first_ts, max(publish_ts) AS last_ts, count(*) AS messages,
       count(DISTINCT necessity) AS necessities
FROM numbered
GROUP BY type, phone, burst
