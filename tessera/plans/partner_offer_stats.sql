-- Per selling partner over distinct offers (NaN as null).
WITH o AS (SELECT DISTINCT ON (offer_id) * FROM policy_offers)
SELECT partner_id,
       CAST(count(*) AS BIGINT) AS n_offers,
       CAST(count(CASE WHEN NOT isnan(nullif(issued_nap, 1e308)) THEN issued_nap END) AS BIGINT) AS n_issued,
       coalesce(sum(CASE WHEN NOT isnan(nullif(issued_nap, 1e308)) THEN issued_nap END), 0.0) AS issued_nap_sum,
       min(CASE WHEN NOT isnan(nullif(offer_premium_amount, 1e308)) THEN offer_premium_amount END) AS min_premium
FROM o GROUP BY partner_id
