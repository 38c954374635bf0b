SELECT (3 - grouping(city) - grouping(necessity) - grouping(disponibility))::INT AS depth, city, necessity, disponibility,
       count(*) FILTER (type = 'pair') AS pairs, count(*) FILTER (type = 'affected') AS expired_requests,
       count(*) FILTER (type = 'volunteer') AS expired_offers, expired_requests - expired_offers AS shortfall
FROM (
    SELECT city, necessity, disponibility, 'pair' AS type FROM matched_history
    UNION ALL
    SELECT city, necessity, disponibility, type FROM unmatched_history WHERE type IN ('affected', 'volunteer')
)
GROUP BY ROLLUP (city, necessity, disponibility)
HAVING count(*) > 0
