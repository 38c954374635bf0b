-- with: waits=form_waits settled
SELECT registration_id, if(paired, 'matched', 'expired') AS status, window_start, partners FROM settled
UNION ALL
SELECT registration_id, 'rejected', NULL, 0 FROM validated WHERE reject_reason IS NOT NULL
