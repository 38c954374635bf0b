WITH asked AS (
    SELECT search_id, right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS digits, if(length(digits) = 9, digits, NULL) AS number
    FROM phone_searches
), paired AS MATERIALIZED (
    SELECT right(regexp_replace(COLUMNS('_phone$'), '[^0-9]', '', 'g'), 9) FROM matched_history
), expired AS MATERIALIZED (
    SELECT right(regexp_replace(phone, '[^0-9]', '', 'g'), 9) AS phone FROM unmatched_history
)
SELECT search_id, number,
       (SELECT count(*) FROM paired WHERE number IN (affected_phone, volunteer_phone)) AS matched_rows,
       (SELECT count(*) FROM expired WHERE number = phone) AS unmatched_rows
FROM asked
