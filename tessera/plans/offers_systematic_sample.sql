-- Every thousandth distinct offer in offer-number order, from the first.
WITH o AS (SELECT DISTINCT ON (offer_id) offer_id,
                  CASE WHEN NOT isnan(nullif(offer_premium_amount, 1e308)) THEN offer_premium_amount END AS p
           FROM policy_offers),
r AS (SELECT CAST(row_number() OVER (ORDER BY offer_id) - 1 AS BIGINT) AS position, offer_id, p FROM o)
SELECT position, offer_id, p AS offer_premium_amount FROM r WHERE position % 1000 = 0
