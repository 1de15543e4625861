-- Refinance counts in ten equal right-closed ranges between min and max.
WITH v AS (SELECT refinance AS v FROM weekly_refinance WHERE refinance IS NOT NULL AND NOT isnan(nullif(refinance, 1e308))),
s AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
b AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11)),
e AS (SELECT bin, lo + (bin - 1) * ((hi - lo) / 10) AS lower,
             CASE WHEN bin = 10 THEN hi ELSE lo + bin * ((hi - lo) / 10) END AS upper FROM b, s)
SELECT e.bin, e.lower, e.upper, CAST(count(v.v) AS BIGINT) AS count
FROM e LEFT JOIN v ON (v.v > e.lower OR (e.bin = 1 AND v.v >= e.lower)) AND v.v <= e.upper
GROUP BY e.bin, e.lower, e.upper
