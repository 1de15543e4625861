-- Box-plot numbers of monthly premium per product type over distinct offers.
WITH o AS (SELECT DISTINCT ON (offer_id) product_type,
                  CASE WHEN NOT isnan(nullif(offer_premium_amount, 1e308)) THEN offer_premium_amount END AS v
           FROM policy_offers),
v AS (SELECT product_type, v FROM o WHERE product_type IS NOT NULL AND v IS NOT NULL),
q AS (SELECT product_type, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q)
SELECT f.product_type, CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3,
       min(v.v) FILTER (WHERE v.v >= f.lf AND v.v <= f.hf) AS whisker_low,
       max(v.v) FILTER (WHERE v.v >= f.lf AND v.v <= f.hf) AS whisker_high,
       CAST(count(*) FILTER (WHERE v.v < f.lf OR v.v > f.hf) AS BIGINT) AS n_outliers
FROM f JOIN v ON f.product_type = v.product_type
GROUP BY f.product_type, f.n, f.q1, f.median, f.q3
