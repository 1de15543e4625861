-- Dense arrival position of every distinct offer.
WITH o AS (SELECT DISTINCT ON (offer_id) offer_id, ingested_at FROM policy_offers)
SELECT offer_id, CAST(row_number() OVER (ORDER BY ingested_at, offer_id) - 1 AS BIGINT) AS position FROM o
