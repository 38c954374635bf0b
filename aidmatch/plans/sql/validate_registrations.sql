-- with: validated
SELECT registration_id, reject_reason IS NULL AS accepted, reject_reason FROM validated
