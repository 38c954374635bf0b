-- with: shaped_requests
SELECT *, to_json(struct_pack(*COLUMNS(* EXCLUDE (request_id))))::VARCHAR AS value FROM shaped_requests
