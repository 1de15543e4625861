-- Distinct offers joined to partner master data; unknown partners drop out.
WITH o AS (SELECT DISTINCT ON (offer_id) offer_id, partner_id, partner_marker FROM policy_offers)
SELECT o.offer_id, o.partner_id, o.partner_marker, p.partner_name, p.channel, p.region
FROM o JOIN partners p ON o.partner_id = p.partner_id
