SELECT phone, count(*) FILTER (role = 'affected') AS pairs_as_affected,
       count(*) FILTER (role = 'volunteer') AS pairs_as_volunteer, count(*) FILTER (role = 'expired') AS expired,
       CASE expired WHEN 0 THEN 'matched' WHEN count(*) THEN 'unmatched' ELSE 'both' END AS status
FROM (
    SELECT affected_phone AS phone, 'affected' AS role FROM matched_history
    UNION ALL SELECT volunteer_phone, 'volunteer' FROM matched_history
    UNION ALL SELECT phone, 'expired' FROM unmatched_history
)
WHERE phone <> ''
GROUP BY phone
