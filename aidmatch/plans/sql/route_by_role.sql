-- with: form_messages
SELECT registration_id, topic FROM form_messages
