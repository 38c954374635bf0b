SELECT * FROM unmatched_history WHERE affected_latitude IS NOT NULL AND affected_longitude IS NOT NULL
