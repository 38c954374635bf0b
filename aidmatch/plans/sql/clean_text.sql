-- with: validated
SELECT registration_id, clean_name AS name, clean_phone AS phone, clean_message AS message FROM validated
