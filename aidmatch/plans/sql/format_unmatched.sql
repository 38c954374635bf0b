-- with: unmatched_rows
SELECT * FROM unmatched_rows
