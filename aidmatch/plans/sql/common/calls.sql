-- with: accents
SELECT * REPLACE (make_timestamp(epoch_us(c.created_ts)) AS created_ts),
       printf('%s_%05d', type, person_no) AS person_id,
       strftime(make_timestamp(epoch_us(c.created_ts)), '%Y-%m-%dT%H:%M:%SZ') AS timestamp,
       translate(name, accented, plain) AS folded,
       '+34-' || phone_number AS phone
FROM accents, (
    SELECT 'affected' AS type, * RENAME (request_id AS entry_id, affected_no AS person_no) FROM feed_requests
    UNION ALL BY NAME
    SELECT 'volunteer' AS type, * RENAME (offer_id AS entry_id, volunteer_no AS person_no) FROM feed_offers
) c
