-- with: validated
SELECT registration_id, category, necessity, necessity_code FROM validated
