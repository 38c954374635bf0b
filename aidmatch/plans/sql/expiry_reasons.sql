-- with: fates
WITH offered AS (
    SELECT DISTINCT publish_ts::DATE AS day, city, necessity, queue FROM fates WHERE type = 'volunteer'
), unmet AS (
    SELECT city, necessity,
           EXISTS (FROM offered o WHERE o.day = f.publish_ts::DATE AND o.queue = f.queue) AS own_slot,
           EXISTS (
               FROM offered o
               WHERE o.day = f.publish_ts::DATE AND o.city IS NOT DISTINCT FROM f.city
                   AND o.necessity IS NOT DISTINCT FROM f.necessity
           ) AS any_slot
    FROM fates f
    WHERE type = 'affected' AND NOT paired
)
SELECT city, necessity, count(*) AS expired, count(*) FILTER (own_slot) AS bad_timing,
       count(*) FILTER (any_slot AND NOT own_slot) AS other_slot, count(*) FILTER (NOT any_slot) AS no_offer
FROM unmet
GROUP BY ALL
