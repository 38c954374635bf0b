-- with: form_messages
SELECT *, to_json(struct_pack(name, phone, category, necessity, city, disponibility, message))::VARCHAR AS value
FROM form_messages
