-- First and last quote of every application over distinct offers.
WITH o AS (SELECT DISTINCT ON (offer_id) * FROM policy_offers WHERE application_nr IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY application_nr ORDER BY quote_generated_at, offer_id) AS up,
             row_number() OVER (PARTITION BY application_nr ORDER BY quote_generated_at DESC, offer_id DESC) AS down,
             CASE WHEN NOT isnan(nullif(offered_nap, 1e308)) THEN offered_nap END AS nap FROM o)
SELECT application_nr, count(*) AS n_offers, max(CASE WHEN up = 1 THEN offer_id END) AS first_offer_id,
       max(CASE WHEN down = 1 THEN offer_id END) AS last_offer_id, max(CASE WHEN down = 1 THEN offer_stat_desc END) AS last_status,
       count(CASE WHEN offer_stat_desc = 'Issued' THEN 1 END) > 0 AS ever_issued,
       max(CASE WHEN down = 1 THEN nap END) - max(CASE WHEN up = 1 THEN nap END) AS nap_change
FROM r GROUP BY application_nr
