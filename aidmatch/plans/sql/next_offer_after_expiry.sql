-- with: fates
SELECT r.message_id AS request_message_id, city, necessity, disponibility, expired_ts, offer_message_id, offer_ts
FROM (SELECT *, window_start + INTERVAL 1 MINUTE AS expired_ts FROM fates WHERE type = 'affected' AND NOT paired) r
ASOF LEFT JOIN (
    SELECT queue, publish_ts AS offer_ts, min(message_id) AS offer_message_id FROM fates WHERE type = 'volunteer' GROUP BY ALL
) o ON r.queue = o.queue AND r.expired_ts <= o.offer_ts
