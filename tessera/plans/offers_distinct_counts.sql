-- Exact distinct non-null values per offer column (NaN is not a value).
SELECT column_name, n_distinct FROM (SELECT
  CAST(count(DISTINCT offer_id) AS BIGINT) AS offer_id, CAST(count(DISTINCT application_nr) AS BIGINT) AS application_nr,
  CAST(count(DISTINCT partner_id) AS BIGINT) AS partner_id, CAST(count(DISTINCT partner_marker) AS BIGINT) AS partner_marker,
  CAST(count(DISTINCT quote_generated_at) AS BIGINT) AS quote_generated_at,
  CAST(count(DISTINCT effective_date) AS BIGINT) AS effective_date, CAST(count(DISTINCT paid_to_date) AS BIGINT) AS paid_to_date,
  CAST(count(DISTINCT CASE WHEN NOT isnan(nullif(offer_coverage_amount, 1e308)) THEN offer_coverage_amount END) AS BIGINT) AS offer_coverage_amount,
  CAST(count(DISTINCT CASE WHEN NOT isnan(nullif(offer_premium_amount, 1e308)) THEN offer_premium_amount END) AS BIGINT) AS offer_premium_amount,
  CAST(count(DISTINCT CASE WHEN NOT isnan(nullif(offered_nap, 1e308)) THEN offered_nap END) AS BIGINT) AS offered_nap,
  CAST(count(DISTINCT CASE WHEN NOT isnan(nullif(issued_nap, 1e308)) THEN issued_nap END) AS BIGINT) AS issued_nap,
  CAST(count(DISTINCT CASE WHEN NOT isnan(nullif(age_at_app_received, 1e308)) THEN age_at_app_received END) AS BIGINT) AS age_at_app_received,
  CAST(count(DISTINCT offer_stat_desc) AS BIGINT) AS offer_stat_desc, CAST(count(DISTINCT offer_billing_method) AS BIGINT) AS offer_billing_method,
  CAST(count(DISTINCT pmnt_freq_desc) AS BIGINT) AS pmnt_freq_desc, CAST(count(DISTINCT current_bill_method) AS BIGINT) AS current_bill_method,
  CAST(count(DISTINCT product_type) AS BIGINT) AS product_type, CAST(count(DISTINCT agent_comment) AS BIGINT) AS agent_comment,
  CAST(count(DISTINCT ingested_at) AS BIGINT) AS ingested_at
  FROM policy_offers)
UNPIVOT (n_distinct FOR column_name IN (offer_id, application_nr, partner_id, partner_marker, quote_generated_at,
  effective_date, paid_to_date, offer_coverage_amount, offer_premium_amount, offered_nap, issued_nap,
  age_at_app_received, offer_stat_desc, offer_billing_method, pmnt_freq_desc, current_bill_method, product_type,
  agent_comment, ingested_at))
