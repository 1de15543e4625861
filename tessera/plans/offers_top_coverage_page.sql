-- The 100 distinct offers with the largest sum assured, ties by offer_id.
WITH o AS (SELECT DISTINCT ON (offer_id) offer_id, partner_id,
                  CASE WHEN NOT isnan(nullif(offer_coverage_amount, 1e308)) THEN offer_coverage_amount END AS c,
                  CASE WHEN NOT isnan(nullif(offer_premium_amount, 1e308)) THEN offer_premium_amount END AS p
           FROM policy_offers)
SELECT CAST(row_number() OVER (ORDER BY c DESC, offer_id) AS INTEGER) AS rank, offer_id, partner_id,
       c AS offer_coverage_amount, p AS offer_premium_amount
FROM o WHERE c IS NOT NULL ORDER BY c DESC, offer_id LIMIT 100
