-- Partners as stored beside distinct offers summed per partner, from either side.
WITH o AS (SELECT DISTINCT ON (offer_id) partner_id, offered_nap, quote_generated_at FROM policy_offers),
s AS (SELECT partner_id, count(*) AS n_offers,
             coalesce(sum(CASE WHEN NOT isnan(nullif(offered_nap, 1e308)) THEN offered_nap END), 0.0) AS offered_nap_sum,
             max(quote_generated_at) AS last_quote_at
      FROM o GROUP BY partner_id)
SELECT coalesce(p.partner_id, s.partner_id) AS partner_id, p.partner_name, p.channel, p.region, p.is_active,
       s.n_offers, s.offered_nap_sum, s.last_quote_at, p.partner_id IS NOT NULL AS in_partners, s.partner_id IS NOT NULL AS in_offers
FROM partners p FULL JOIN s ON p.partner_id = s.partner_id
