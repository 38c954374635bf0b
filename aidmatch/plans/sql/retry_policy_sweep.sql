-- with: waits=swept_waits settled
SELECT window_seconds, max_attempts, coalesce(sum(partners) FILTER (type = 'affected'), 0)::BIGINT AS pairs,
       count(*) FILTER (paired AND type = 'affected') AS matched_requests,
       count(*) FILTER (paired AND type = 'volunteer') AS matched_offers,
       count(*) FILTER (NOT paired AND type = 'affected') AS expired_requests,
       count(*) FILTER (NOT paired AND type = 'volunteer') AS expired_offers
FROM (FROM (VALUES (30), (60), (300)) w(window_seconds), (VALUES (1), (7), (15)) a(max_attempts))
LEFT JOIN settled USING (window_seconds, max_attempts)
GROUP BY ALL
