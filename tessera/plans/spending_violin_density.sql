-- Kernel density of spending score per membership tier on 100 points reaching two bandwidths past the data.
WITH v AS (SELECT membership, spending_score AS v FROM shoppers
           WHERE spending_score IS NOT NULL AND NOT isnan(nullif(spending_score, 1e308))),
st AS (SELECT membership, count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM v GROUP BY 1),
h AS (SELECT membership, n, s * power(n, -0.2) AS h, lo, hi FROM st WHERE n >= 2 AND s > 0),
g AS (SELECT membership, CAST(i AS INTEGER) AS i, (lo - 2 * h) + i * ((hi - lo + 4 * h) / 99) AS x, n, h
      FROM h, range(0, 100) t(i))
SELECT g.membership, g.i, g.x,
       sum(exp(-power(g.x - v.v, 2) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v ON g.membership IS NOT DISTINCT FROM v.membership GROUP BY g.membership, g.i, g.x, g.n, g.h
