-- Pearson r of sum assured and monthly premium per product type and overall.
WITH o AS (SELECT DISTINCT ON (offer_id) product_type,
                  CASE WHEN NOT isnan(nullif(offer_coverage_amount, 1e308)) THEN offer_coverage_amount END AS x,
                  CASE WHEN NOT isnan(nullif(offer_premium_amount, 1e308)) THEN offer_premium_amount END AS y
           FROM policy_offers),
g AS (SELECT product_type, regr_count(y, x) AS n, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy
      FROM o WHERE product_type IS NOT NULL GROUP BY product_type
      UNION ALL
      SELECT NULL, regr_count(y, x), regr_sxy(y, x), regr_sxx(y, x), regr_syy(y, x) FROM o)
SELECT product_type, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS r
FROM g
