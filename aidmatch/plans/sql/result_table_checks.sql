WITH both_tables AS (
    SELECT 'matched' AS table_name, count(*) AS total_rows, MAP {
        'empty_key': count(*) FILTER ((city <> '' AND necessity <> '' AND disponibility <> '') IS NOT TRUE),
        'no_phone': count(*) FILTER ((affected_phone <> '' AND volunteer_phone <> '') IS NOT TRUE),
        'half_located': count(*) FILTER ((affected_latitude IS NULL) <> (affected_longitude IS NULL)),
        'near_origin': count(*) FILTER (abs(affected_latitude) <= 0.1 AND abs(affected_longitude) <= 0.1),
        'repeated_row': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM matched_history)),
        'self_pair': count(*) FILTER (affected_phone <> '' AND affected_phone = volunteer_phone),
        'no_name': count(*) FILTER ((affected_name <> '' AND volunteer_name <> '') IS NOT TRUE)
    } AS failing
    FROM matched_history
    UNION ALL
    SELECT 'unmatched', count(*), MAP {
        'empty_key': count(*) FILTER ((city <> '' AND necessity <> '' AND disponibility <> '') IS NOT TRUE),
        'no_phone': count(*) FILTER ((phone <> '') IS NOT TRUE),
        'half_located': count(*) FILTER ((affected_latitude IS NULL) <> (affected_longitude IS NULL)),
        'near_origin': count(*) FILTER (abs(affected_latitude) <= 0.1 AND abs(affected_longitude) <= 0.1),
        'repeated_row': count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM unmatched_history)),
        'bad_type': count(*) FILTER (type NOT IN ('affected', 'volunteer')),
        'not_exhausted': count(*) FILTER ((processed >= 7) IS NOT TRUE)
    }
    FROM unmatched_history
)
SELECT table_name, unnest(map_keys(failing)) AS rule, total_rows, unnest(map_values(failing)) AS failing_rows
FROM both_tables
