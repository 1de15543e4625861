-- The five smallest and five largest offer numbers.
WITH o AS (SELECT DISTINCT ON (offer_id) offer_id, application_nr, partner_id, quote_generated_at FROM policy_offers),
h AS (SELECT * FROM o ORDER BY offer_id LIMIT 5),
t AS (SELECT * FROM o ORDER BY offer_id DESC LIMIT 5)
SELECT 'head' AS side, CAST(row_number() OVER (ORDER BY offer_id) AS INTEGER) AS rank, * FROM h
UNION ALL
SELECT 'tail' AS side, CAST(row_number() OVER (ORDER BY offer_id) AS INTEGER) AS rank, * FROM t
