SELECT r.*, n.category_code, n.necessity_code,
       regexp_replace(name, edges, '', 'g') AS clean_name,
       regexp_replace(phone, edges, '', 'g') AS clean_phone,
       regexp_replace(nullif(message, ''), edges, '', 'g') AS clean_message,
       CASE
           WHEN coalesce(clean_name, '') = '' THEN 'blank_name'
           WHEN coalesce(clean_phone, '') = '' THEN 'blank_phone'
           WHEN phone = '+34 ' THEN 'default_phone'
           WHEN coalesce(user_type, '') NOT IN ('Afectado', 'Voluntario') THEN 'bad_role'
           WHEN n.necessity_code IS NULL THEN 'bad_need'
           WHEN c.form_label IS NULL THEN 'bad_city'
           WHEN coalesce(lower(disponibility), '') NOT IN ('manana', 'tarde') THEN 'bad_slot'
       END AS reject_reason
FROM (SELECT *, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$' AS edges FROM registrations) r
LEFT JOIN need_labels n ON n.category_label = r.category AND n.necessity_label = r.necessity
LEFT JOIN (SELECT DISTINCT form_label FROM cities) c ON c.form_label = r.city
