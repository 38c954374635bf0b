SELECT * FROM unmatched_history WHERE abs(affected_latitude) <= 90 AND abs(affected_longitude) <= 180
