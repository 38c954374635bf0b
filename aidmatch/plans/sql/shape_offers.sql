-- with: shaped_offers
SELECT * FROM shaped_offers
