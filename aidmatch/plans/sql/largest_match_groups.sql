-- with: fates
SELECT row_number() OVER (ORDER BY requests * offers DESC, window_start, city, necessity, disponibility)::INT AS place,
       *, requests * offers AS pairs
FROM (
    SELECT window_start, city, necessity, disponibility,
           count(*) FILTER (type = 'affected') AS requests, count(*) FILTER (type = 'volunteer') AS offers
    FROM fates
    WHERE paired AND city IS NOT NULL AND necessity IS NOT NULL AND disponibility IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 100
