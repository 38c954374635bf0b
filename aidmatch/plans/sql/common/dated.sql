SELECT *, CASE WHEN strftime(parsed, '%Y-%m-%dT%H:%M:%SZ') = timestamp AND year(parsed) > 0 THEN parsed::DATE END AS day
FROM (SELECT *, try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS parsed FROM unmatched_history)
