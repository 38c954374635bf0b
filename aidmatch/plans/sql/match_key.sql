-- with: records
SELECT city, necessity, disponibility,
       count(*) FILTER (type = 'affected') AS requests, count(*) FILTER (type = 'volunteer') AS offers
FROM records
GROUP BY ALL
