-- Per known partner: offers, offers without a marker, and markers naming another channel.
WITH o AS (SELECT DISTINCT ON (offer_id) offer_id, partner_id, partner_marker FROM policy_offers)
SELECT o.partner_id, p.channel, CAST(count(*) AS BIGINT) AS n_offers,
       CAST(count(*) FILTER (WHERE o.partner_marker IS NULL) AS BIGINT) AS n_marker_missing,
       CAST(count(*) FILTER (WHERE lower(trim(o.partner_marker)) <> lower(p.channel)) AS BIGINT) AS n_mismatch,
       count(*) FILTER (WHERE lower(trim(o.partner_marker)) <> lower(p.channel)) / count(*) AS mismatch_share
FROM o JOIN partners p ON o.partner_id = p.partner_id
GROUP BY o.partner_id, p.channel
