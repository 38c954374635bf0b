-- with: shaped_requests
SELECT * FROM shaped_requests
