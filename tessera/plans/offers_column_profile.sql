-- Type, filled and missing count of every offer column (NaN counts as missing).
WITH c AS (SELECT count(*) AS n,
  count(offer_id) AS c0, count(application_nr) AS c1, count(partner_id) AS c2, count(partner_marker) AS c3,
  count(quote_generated_at) AS c4, count(effective_date) AS c5, count(paid_to_date) AS c6,
  count(CASE WHEN NOT isnan(nullif(offer_coverage_amount, 1e308)) THEN 1 END) AS c7,
  count(CASE WHEN NOT isnan(nullif(offer_premium_amount, 1e308)) THEN 1 END) AS c8,
  count(CASE WHEN NOT isnan(nullif(offered_nap, 1e308)) THEN 1 END) AS c9,
  count(CASE WHEN NOT isnan(nullif(issued_nap, 1e308)) THEN 1 END) AS c10,
  count(CASE WHEN NOT isnan(nullif(age_at_app_received, 1e308)) THEN 1 END) AS c11,
  count(offer_stat_desc) AS c12, count(offer_billing_method) AS c13, count(pmnt_freq_desc) AS c14,
  count(current_bill_method) AS c15, count(product_type) AS c16, count(agent_comment) AS c17, count(ingested_at) AS c18
  FROM policy_offers),
m(position, column_name, data_type) AS (VALUES (0, 'offer_id', 'bigint'), (1, 'application_nr', 'string'),
  (2, 'partner_id', 'bigint'), (3, 'partner_marker', 'string'), (4, 'quote_generated_at', 'timestamp_ntz'),
  (5, 'effective_date', 'string'), (6, 'paid_to_date', 'string'), (7, 'offer_coverage_amount', 'double'),
  (8, 'offer_premium_amount', 'double'), (9, 'offered_nap', 'double'), (10, 'issued_nap', 'double'),
  (11, 'age_at_app_received', 'double'), (12, 'offer_stat_desc', 'string'), (13, 'offer_billing_method', 'string'),
  (14, 'pmnt_freq_desc', 'string'), (15, 'current_bill_method', 'string'), (16, 'product_type', 'string'),
  (17, 'agent_comment', 'string'), (18, 'ingested_at', 'timestamp_ntz')),
v AS (SELECT n, unnest([c0, c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12, c13, c14, c15, c16, c17, c18]) AS nn,
             unnest(range(0, 19)) AS position FROM c)
SELECT CAST(m.position AS INTEGER) AS position, m.column_name, m.data_type, CAST(v.nn AS BIGINT) AS non_null,
       CAST(v.n - v.nn AS BIGINT) AS missing, v.n - v.nn > 0 AS any_missing
FROM m JOIN v ON m.position = v.position
