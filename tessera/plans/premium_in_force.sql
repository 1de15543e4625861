-- Every month start with the issued policies that cover it.
WITH o AS (SELECT DISTINCT ON (offer_id) * FROM policy_offers WHERE offer_stat_desc = 'Issued'),
d AS (SELECT coalesce(product_type, 'SI Whole Life') AS product_type,
             CASE WHEN regexp_full_match(effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(effective_date, '%Y-%m-%d') AS DATE) END AS f,
             CASE WHEN regexp_full_match(paid_to_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(paid_to_date, '%Y-%m-%d') AS DATE) END AS t,
             coalesce(CASE WHEN NOT isnan(nullif(issued_nap, 1e308)) THEN issued_nap END,
                      CASE WHEN NOT isnan(nullif(offered_nap, 1e308)) THEN offered_nap END, 0.0) AS nap
      FROM o),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(f)), date_trunc('month', max(t)), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM d)
SELECT month_start, product_type, count(*) AS n_policies, sum(nap) AS annual_premium
FROM m JOIN d ON f <= month_start AND month_start < t GROUP BY month_start, product_type
