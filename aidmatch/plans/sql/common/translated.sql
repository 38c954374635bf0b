-- with: records
SELECT r.* REPLACE (
           coalesce((SELECT min(c.city) FROM cities c WHERE c.form_label = r.city), r.city) AS city,
           coalesce((SELECT min(feed_necessity) FROM need_labels WHERE necessity_code = r.necessity), r.necessity) AS necessity,
           CASE r.disponibility WHEN 'manana' THEN 'morning' WHEN 'tarde' THEN 'afternoon' ELSE r.disponibility END AS disponibility
       ),
       [r.city, r.necessity, r.disponibility] AS sent_key
FROM records r
