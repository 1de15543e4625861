-- Filled count, distinct values, most frequent value (smallest on ties) and its frequency per text column.
WITH t AS (
  SELECT 'application_nr' AS column_name, application_nr AS v FROM policy_offers
  UNION ALL SELECT 'partner_marker', partner_marker FROM policy_offers
  UNION ALL SELECT 'effective_date', effective_date FROM policy_offers
  UNION ALL SELECT 'paid_to_date', paid_to_date FROM policy_offers
  UNION ALL SELECT 'offer_stat_desc', offer_stat_desc FROM policy_offers
  UNION ALL SELECT 'offer_billing_method', offer_billing_method FROM policy_offers
  UNION ALL SELECT 'pmnt_freq_desc', pmnt_freq_desc FROM policy_offers
  UNION ALL SELECT 'current_bill_method', current_bill_method FROM policy_offers
  UNION ALL SELECT 'product_type', product_type FROM policy_offers
  UNION ALL SELECT 'agent_comment', agent_comment FROM policy_offers),
c AS (SELECT column_name, v, count(*) AS n FROM t WHERE v IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, v) AS k FROM c)
SELECT column_name, CAST(sum(n) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS unique,
       max(CASE WHEN k = 1 THEN v END) AS top, CAST(max(CASE WHEN k = 1 THEN n END) AS BIGINT) AS freq
FROM r GROUP BY column_name
