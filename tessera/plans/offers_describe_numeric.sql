-- count, mean, sample std, min, quartiles and max of the offer figures.
WITH t AS (
  SELECT 'offer_coverage_amount' AS column_name, offer_coverage_amount AS v FROM policy_offers
  UNION ALL SELECT 'offer_premium_amount', offer_premium_amount FROM policy_offers
  UNION ALL SELECT 'offered_nap', offered_nap FROM policy_offers
  UNION ALL SELECT 'issued_nap', issued_nap FROM policy_offers
  UNION ALL SELECT 'age_at_app_received', age_at_app_received FROM policy_offers),
c AS (SELECT column_name, CASE WHEN NOT isnan(nullif(v, 1e308)) THEN v END AS v FROM t)
SELECT column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM c GROUP BY column_name
