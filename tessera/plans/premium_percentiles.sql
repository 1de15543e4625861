-- Interpolated premium percentiles per product type over distinct offers.
WITH o AS (SELECT DISTINCT ON (offer_id) product_type,
                  CASE WHEN NOT isnan(nullif(offer_premium_amount, 1e308)) THEN offer_premium_amount END AS v
           FROM policy_offers),
q AS (SELECT product_type, quantile_cont(v, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]) AS qs
      FROM o WHERE product_type IS NOT NULL AND v IS NOT NULL GROUP BY product_type)
SELECT product_type, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99][i] AS p, qs[i] AS value
FROM q, range(1, 8) t(i)
