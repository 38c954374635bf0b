-- with: form_messages
SELECT * EXCLUDE (topic) FROM form_messages
