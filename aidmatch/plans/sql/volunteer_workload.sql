SELECT volunteer_phone, count(*) AS pairs, count(DISTINCT person) AS people,
       count(DISTINCT person) FILTER (helpers = 1) AS sole_helper_of, count(DISTINCT city) AS cities,
       first(necessity ORDER BY times DESC, necessity) AS main_necessity
FROM (
    SELECT *, nullif(affected_phone, '') AS person,
           count(DISTINCT volunteer_phone) OVER (PARTITION BY affected_phone) AS helpers,
           count(*) OVER (PARTITION BY volunteer_phone, necessity) AS times
    FROM matched_history
    WHERE volunteer_phone <> ''
)
GROUP BY volunteer_phone
