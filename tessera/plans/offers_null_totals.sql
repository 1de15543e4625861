-- Whole-table missing cells (NaN counts) and columns with any gap.
WITH c AS (
  SELECT count(*) AS n,
    count(*) - count(offer_id) AS m1, count(*) - count(application_nr) AS m2, count(*) - count(partner_id) AS m3,
    count(*) - count(partner_marker) AS m4, count(*) - count(quote_generated_at) AS m5,
    count(*) - count(effective_date) AS m6, count(*) - count(paid_to_date) AS m7,
    count(*) - count(CASE WHEN NOT isnan(nullif(offer_coverage_amount, 1e308)) THEN 1 END) AS m8,
    count(*) - count(CASE WHEN NOT isnan(nullif(offer_premium_amount, 1e308)) THEN 1 END) AS m9,
    count(*) - count(CASE WHEN NOT isnan(nullif(offered_nap, 1e308)) THEN 1 END) AS m10,
    count(*) - count(CASE WHEN NOT isnan(nullif(issued_nap, 1e308)) THEN 1 END) AS m11,
    count(*) - count(CASE WHEN NOT isnan(nullif(age_at_app_received, 1e308)) THEN 1 END) AS m12,
    count(*) - count(offer_stat_desc) AS m13, count(*) - count(offer_billing_method) AS m14,
    count(*) - count(pmnt_freq_desc) AS m15, count(*) - count(current_bill_method) AS m16,
    count(*) - count(product_type) AS m17, count(*) - count(agent_comment) AS m18,
    count(*) - count(ingested_at) AS m19
  FROM policy_offers)
SELECT CAST(n AS BIGINT) AS n_rows, 19 AS n_columns,
       CAST(m1+m2+m3+m4+m5+m6+m7+m8+m9+m10+m11+m12+m13+m14+m15+m16+m17+m18+m19 AS BIGINT) AS missing_cells,
       CAST((m1>0)::INT+(m2>0)::INT+(m3>0)::INT+(m4>0)::INT+(m5>0)::INT+(m6>0)::INT+(m7>0)::INT+(m8>0)::INT
            +(m9>0)::INT+(m10>0)::INT+(m11>0)::INT+(m12>0)::INT+(m13>0)::INT+(m14>0)::INT+(m15>0)::INT
            +(m16>0)::INT+(m17>0)::INT+(m18>0)::INT+(m19>0)::INT AS INTEGER) AS columns_with_missing
FROM c
