-- with: matched_rows
SELECT * FROM matched_rows
