-- Frequency, share and rank of each partner marker as keyed.
WITH c AS (SELECT partner_marker, count(*) AS n FROM policy_offers WHERE partner_marker IS NOT NULL GROUP BY 1)
SELECT partner_marker, CAST(n AS BIGINT) AS n, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, partner_marker) AS INTEGER) AS rank
FROM c
