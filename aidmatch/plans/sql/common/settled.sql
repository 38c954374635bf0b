-- The fate of each row of `waits`, by walking through each queue's windows one after the other.
WITH RECURSIVE arrivals AS MATERIALIZED (
    SELECT queue, arrival, row_number() OVER (PARTITION BY queue ORDER BY arrival) AS step,
           max(deadline) FILTER (type = 'affected') AS request_until,
           max(deadline) FILTER (type = 'volunteer') AS offer_until
    FROM waits
    GROUP BY queue, arrival
), walk AS (
    SELECT * FROM arrivals WHERE step = 1
    UNION ALL
    SELECT a.queue, a.arrival, a.step,
           greatest(a.request_until, if(w.request_until >= w.arrival AND w.offer_until >= w.arrival, NULL, w.request_until)),
           greatest(a.offer_until, if(w.request_until >= w.arrival AND w.offer_until >= w.arrival, NULL, w.offer_until))
    FROM walk w JOIN arrivals a ON a.queue = w.queue AND a.step = w.step + 1
), meetings AS (
    SELECT queue, arrival AS meeting FROM walk WHERE request_until >= arrival AND offer_until >= arrival
), decided AS (
    SELECT w.*, coalesce(meeting <= deadline, false) AS paired, least(meeting, deadline) AS window_start
    FROM waits w ASOF LEFT JOIN meetings m ON w.queue = m.queue AND w.arrival <= m.meeting
)
SELECT *, if(paired, count(*) OVER (PARTITION BY queue, paired, window_start)
                     - count(*) OVER (PARTITION BY queue, paired, window_start, type), 0) AS partners
FROM decided
