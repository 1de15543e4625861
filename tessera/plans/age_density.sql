-- Gaussian kernel density of shopper age on 200 points from min - 3h to max + 3h, h = s n^(-1/5).
WITH v AS (SELECT age AS v FROM shoppers WHERE age IS NOT NULL AND NOT isnan(nullif(age, 1e308))),
st AS (SELECT count(*) AS n, stddev_samp(v) AS s, min(v) AS lo, max(v) AS hi FROM v),
h AS (SELECT n, s * power(n, -0.2) AS h, lo, hi FROM st),
g AS (SELECT CAST(i AS INTEGER) AS i, (lo - 3 * h) + i * ((hi - lo + 6 * h) / 199) AS x, n, h FROM h, range(0, 200) t(i))
SELECT g.i, g.x, sum(exp(-power(g.x - v.v, 2) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g, v GROUP BY g.i, g.x, g.n, g.h
