-- Nested quantile pairs of annual premium offered per offer status, depth max(1, floor(log2 n) - 3),
-- each quantile interpolated linearly at position p(n-1) of the sorted values.
WITH o AS (SELECT DISTINCT ON (offer_id) offer_stat_desc AS s,
                  CASE WHEN NOT isnan(nullif(offered_nap, 1e308)) THEN offered_nap END AS v FROM policy_offers),
x AS (SELECT s, v, row_number() OVER (PARTITION BY s ORDER BY v) - 1 AS i, count(*) OVER (PARTITION BY s) AS n
      FROM o WHERE s IS NOT NULL AND v IS NOT NULL),
g AS (SELECT DISTINCT s, n FROM x),
lv AS (SELECT s, n, CAST(l AS INTEGER) AS level, power(2.0, -(l + 1)) AS p_low, 1 - power(2.0, -(l + 1)) AS p_high
       FROM g, range(1, 64) t(l) WHERE l <= greatest(1, CAST(floor(log2(n)) AS BIGINT) - 3)),
q AS (SELECT s, level, p_low, p_high, side, p * (n - 1) AS pos FROM lv,
        (VALUES ('low'), ('high')) t(side), LATERAL (SELECT CASE WHEN side = 'low' THEN p_low ELSE p_high END AS p)),
val AS (SELECT q.s, q.level, q.side,
               a.v + (q.pos - floor(q.pos)) * (coalesce(b.v, a.v) - a.v) AS value
        FROM q JOIN x a ON a.s = q.s AND a.i = CAST(floor(q.pos) AS BIGINT)
        LEFT JOIN x b ON b.s = q.s AND b.i = CAST(floor(q.pos) AS BIGINT) + 1)
SELECT lv.s AS offer_stat_desc, lv.level, lv.p_low, lv.p_high, lo.value AS lower, hi.value AS upper
FROM lv JOIN val lo ON lo.s = lv.s AND lo.level = lv.level AND lo.side = 'low'
JOIN val hi ON hi.s = lv.s AND hi.level = lv.level AND hi.side = 'high'
