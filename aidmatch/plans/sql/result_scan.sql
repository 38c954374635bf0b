SELECT city, count(*) FILTER (paired) AS matched_rows, count(*) FILTER (NOT paired) AS unmatched_rows
FROM (SELECT city, true AS paired FROM matched_history UNION ALL SELECT city, false FROM unmatched_history)
GROUP BY city
