SELECT registration_id, category,
       (SELECT min(category_code) FROM need_labels WHERE category_label = category) AS category_code
FROM registrations
