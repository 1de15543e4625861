-- Within-tier sum of squares of standardized shopper figures, plus the total.
WITH s AS (SELECT DISTINCT * FROM shoppers),
k AS (SELECT membership, age, income, spending_score, savings FROM s
      WHERE age IS NOT NULL AND NOT isnan(nullif(age, 1e308)) AND income IS NOT NULL AND NOT isnan(nullif(income, 1e308))
        AND spending_score IS NOT NULL AND NOT isnan(nullif(spending_score, 1e308))
        AND savings IS NOT NULL AND NOT isnan(nullif(savings, 1e308))),
st AS (SELECT avg(age) AS ma, coalesce(nullif(stddev_pop(age), 0), 1) AS sa, avg(income) AS mi,
              coalesce(nullif(stddev_pop(income), 0), 1) AS si, avg(spending_score) AS ms,
              coalesce(nullif(stddev_pop(spending_score), 0), 1) AS ss, avg(savings) AS mv,
              coalesce(nullif(stddev_pop(savings), 0), 1) AS sv FROM k),
z AS (SELECT membership, (age - ma) / sa AS a, (income - mi) / si AS b, (spending_score - ms) / ss AS c,
             (savings - mv) / sv AS d FROM k, st),
g AS (SELECT membership, count(*) AS n,
             var_pop(a) * count(*) + var_pop(b) * count(*) + var_pop(c) * count(*) + var_pop(d) * count(*) AS wcss
      FROM z GROUP BY membership)
SELECT membership, CAST(n AS BIGINT) AS n, wcss FROM g
UNION ALL SELECT NULL, CAST(sum(n) AS BIGINT), sum(wcss) FROM g
