-- with: dated
SELECT day, type, count(*) AS stored_rows, count(affected_latitude + affected_longitude) AS alerts FROM dated GROUP BY ALL
