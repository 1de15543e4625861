-- Missing offer categories filled with each column's most frequent value.
WITH o AS (SELECT DISTINCT ON (offer_id) * FROM policy_offers),
m AS (SELECT
  (SELECT offer_stat_desc FROM o WHERE offer_stat_desc IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m1,
  (SELECT offer_billing_method FROM o WHERE offer_billing_method IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m2,
  (SELECT pmnt_freq_desc FROM o WHERE pmnt_freq_desc IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m3,
  (SELECT current_bill_method FROM o WHERE current_bill_method IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m4,
  (SELECT product_type FROM o WHERE product_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m5,
  (SELECT partner_marker FROM o WHERE partner_marker IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m6)
SELECT offer_id, coalesce(offer_stat_desc, m1) AS offer_stat_desc, coalesce(offer_billing_method, m2) AS offer_billing_method,
       coalesce(pmnt_freq_desc, m3) AS pmnt_freq_desc, coalesce(current_bill_method, m4) AS current_bill_method,
       coalesce(product_type, m5) AS product_type, coalesce(partner_marker, m6) AS partner_marker
FROM o, m
