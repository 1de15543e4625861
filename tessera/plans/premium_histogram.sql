-- Thirty equal-width premium bins over the raw table.
WITH v AS (SELECT offer_premium_amount AS v FROM policy_offers
           WHERE offer_premium_amount IS NOT NULL AND NOT isnan(nullif(offer_premium_amount, 1e308))),
s AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31)),
e AS (SELECT bin, lo + (bin - 1) * ((hi - lo) / 30) AS lower,
             CASE WHEN bin = 30 THEN hi ELSE lo + bin * ((hi - lo) / 30) END AS upper FROM b, s)
SELECT e.bin, e.lower, e.upper,
       CAST(count(v.v) AS BIGINT) AS count
FROM e LEFT JOIN v ON v.v >= e.lower AND (v.v < e.upper OR (e.bin = 30 AND v.v <= e.upper))
GROUP BY e.bin, e.lower, e.upper
