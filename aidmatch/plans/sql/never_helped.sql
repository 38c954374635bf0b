SELECT phone, necessity, count(*) AS expired_requests, list_sort(list_distinct(list(city))) AS cities,
       EXISTS (FROM matched_history m WHERE m.affected_phone = u.phone) AS helped_otherwise
FROM unmatched_history u
WHERE type = 'affected' AND necessity IS NOT NULL AND phone <> ''
    AND NOT EXISTS (FROM matched_history m WHERE m.affected_phone = u.phone AND m.necessity = u.necessity)
GROUP BY phone, necessity
