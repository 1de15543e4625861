-- Share of distinct shoppers' incomes at or below each distinct income.
WITH s AS (SELECT DISTINCT * FROM shoppers),
v AS (SELECT income AS v FROM s WHERE income IS NOT NULL AND NOT isnan(nullif(income, 1e308))),
c AS (SELECT v, count(*) AS n_at FROM v GROUP BY v)
SELECT v AS income, CAST(n_at AS BIGINT) AS n_at,
       sum(n_at) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / (SELECT count(*) FROM v) AS share
FROM c
