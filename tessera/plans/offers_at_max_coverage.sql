-- Every distinct offer tied at the largest sum assured.
WITH o AS (SELECT DISTINCT ON (offer_id) offer_id, partner_id,
                  CASE WHEN NOT isnan(nullif(offer_coverage_amount, 1e308)) THEN offer_coverage_amount END AS c
           FROM policy_offers)
SELECT offer_id, partner_id, c AS offer_coverage_amount FROM o WHERE c = (SELECT max(c) FROM o)
