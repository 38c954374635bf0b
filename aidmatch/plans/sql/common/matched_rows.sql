-- with: pairs
SELECT * EXCLUDE (window_start, whole_key, request_message_id, offer_message_id) FROM pairs WHERE whole_key
