-- The offer-cleaning job over distinct offers ordered by offer_id: drop offers without an application,
-- fill payment frequency, parse each date text (exact yyyy-MM-dd), interpolate it linearly in row
-- position and drop rows still empty (positions renumbered after each drop), fall back from issued to
-- offered premium, carry the billing method forward, fill the product type and the mean age, and
-- derive two-digit year labels.
WITH o AS (SELECT DISTINCT ON (offer_id) * FROM policy_offers),
a AS (SELECT * REPLACE (coalesce(pmnt_freq_desc, 'Monthly') AS pmnt_freq_desc),
             CASE WHEN regexp_full_match(effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN epoch_us(try_strptime(effective_date, '%Y-%m-%d')) END AS e_us,
             CASE WHEN regexp_full_match(paid_to_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN epoch_us(try_strptime(paid_to_date, '%Y-%m-%d')) END AS p_us
      FROM o WHERE application_nr IS NOT NULL),
e0 AS (SELECT *, row_number() OVER (ORDER BY offer_id) AS pos FROM a),
e1 AS (SELECT *,
         last_value(CASE WHEN e_us IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS pp,
         last_value(e_us IGNORE NULLS) OVER wp AS pv,
         first_value(CASE WHEN e_us IS NOT NULL THEN pos END IGNORE NULLS) OVER wn AS np,
         first_value(e_us IGNORE NULLS) OVER wn AS nv
       FROM e0 WINDOW wp AS (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                      wn AS (ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
e2 AS (SELECT * EXCLUDE (pos, pp, pv, np, nv),
         CASE WHEN e_us IS NOT NULL THEN e_us WHEN pv IS NULL THEN NULL WHEN nv IS NULL THEN pv
              ELSE CAST(round(pv + (nv - pv) * (pos - pp) / (np - pp)) AS BIGINT) END AS e_fill
       FROM e1),
p0 AS (SELECT *, row_number() OVER (ORDER BY offer_id) AS pos FROM e2 WHERE e_fill IS NOT NULL),
p1 AS (SELECT *,
         last_value(CASE WHEN p_us IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS pp,
         last_value(p_us IGNORE NULLS) OVER wp AS pv,
         first_value(CASE WHEN p_us IS NOT NULL THEN pos END IGNORE NULLS) OVER wn AS np,
         first_value(p_us IGNORE NULLS) OVER wn AS nv
       FROM p0 WINDOW wp AS (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                      wn AS (ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
p2 AS (SELECT * EXCLUDE (pos, pp, pv, np, nv),
         CASE WHEN p_us IS NOT NULL THEN p_us WHEN pv IS NULL THEN NULL WHEN nv IS NULL THEN pv
              ELSE CAST(round(pv + (nv - pv) * (pos - pp) / (np - pp)) AS BIGINT) END AS p_fill
       FROM p1),
s AS (SELECT * FROM p2 WHERE p_fill IS NOT NULL),
f AS (SELECT *,
         last_value(current_bill_method IGNORE NULLS) OVER (ORDER BY offer_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cbm,
         avg(CASE WHEN NOT isnan(nullif(age_at_app_received, 1e308)) THEN age_at_app_received END) OVER () AS mean_age
       FROM s)
SELECT offer_id, strftime(quote_generated_at, '%y') AS quote_year, offer_coverage_amount, offer_stat_desc,
       offer_premium_amount, offer_billing_method, pmnt_freq_desc,
       strftime(make_timestamp(e_fill), '%y') AS effective_year, strftime(make_timestamp(p_fill), '%y') AS paid_to_year,
       offered_nap, coalesce(issued_nap, offered_nap) AS issued_nap, cbm AS current_bill_method,
       coalesce(product_type, 'SI Whole Life') AS product_type,
       coalesce(CASE WHEN NOT isnan(nullif(age_at_app_received, 1e308)) THEN age_at_app_received END, mean_age)
         AS age_at_app_received,
       partner_marker
FROM f
