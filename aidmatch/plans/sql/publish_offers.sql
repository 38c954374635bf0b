-- with: shaped_offers
SELECT *, to_json(struct_pack(*COLUMNS(* EXCLUDE (offer_id))))::VARCHAR AS value FROM shaped_offers
