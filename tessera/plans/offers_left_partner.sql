-- Every distinct offer with its partner's data where known.
WITH o AS (SELECT DISTINCT ON (offer_id) offer_id, partner_id FROM policy_offers)
SELECT o.offer_id, o.partner_id, p.partner_name, p.channel, p.region, p.partner_id IS NOT NULL AS known_partner
FROM o LEFT JOIN partners p ON o.partner_id = p.partner_id
