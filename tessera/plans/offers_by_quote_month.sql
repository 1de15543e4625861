-- Offers and issued offers per two-digit year-month of quote generation.
WITH o AS (SELECT DISTINCT ON (offer_id) * FROM policy_offers)
SELECT strftime(quote_generated_at, '%y-%m') AS quote_month,
       CAST(count(*) AS BIGINT) AS n_offers,
       CAST(count(*) FILTER (WHERE offer_stat_desc = 'Issued') AS BIGINT) AS n_issued,
       coalesce(sum(CASE WHEN NOT isnan(nullif(issued_nap, 1e308)) THEN issued_nap END), 0.0) AS issued_nap_sum
FROM o GROUP BY 1
