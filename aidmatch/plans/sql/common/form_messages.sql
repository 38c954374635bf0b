-- with: validated
SELECT registration_id, if(user_type = 'Afectado', 'affected', 'volunteer') AS topic, clean_name AS name,
       clean_phone AS phone, category_code AS category, necessity_code AS necessity, city,
       lower(disponibility) AS disponibility, clean_message AS message
FROM validated
WHERE reject_reason IS NULL
