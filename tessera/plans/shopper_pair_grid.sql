-- Ten-by-ten bin counts of income, budget and savings pairs; histograms on the diagonal.
WITH s AS (SELECT CASE WHEN NOT isnan(nullif(income, 1e308)) THEN income END AS income,
                  CASE WHEN NOT isnan(nullif(budget, 1e308)) THEN budget END AS budget,
                  CASE WHEN NOT isnan(nullif(savings, 1e308)) THEN savings END AS savings FROM shoppers),
e AS (SELECT min(income) AS li, max(income) AS hi, min(budget) AS lb, max(budget) AS hb,
             min(savings) AS ls, max(savings) AS hs FROM s),
b AS (SELECT
   CASE WHEN income IS NULL THEN NULL WHEN hi = li THEN 1
        ELSE least(10, greatest(1, 1 + CAST(floor((income - li) / ((hi - li) / 10)) AS INTEGER))) END AS bi,
   CASE WHEN budget IS NULL THEN NULL WHEN hb = lb THEN 1
        ELSE least(10, greatest(1, 1 + CAST(floor((budget - lb) / ((hb - lb) / 10)) AS INTEGER))) END AS bb,
   CASE WHEN savings IS NULL THEN NULL WHEN hs = ls THEN 1
        ELSE least(10, greatest(1, 1 + CAST(floor((savings - ls) / ((hs - ls) / 10)) AS INTEGER))) END AS bs
   FROM s, e),
p AS (SELECT 'income' AS column_a, 'income' AS column_b, bi AS bin_a, bi AS bin_b FROM b
      UNION ALL SELECT 'income', 'budget', bi, bb FROM b UNION ALL SELECT 'income', 'savings', bi, bs FROM b
      UNION ALL SELECT 'budget', 'budget', bb, bb FROM b UNION ALL SELECT 'budget', 'savings', bb, bs FROM b
      UNION ALL SELECT 'savings', 'savings', bs, bs FROM b)
SELECT column_a, column_b, bin_a, bin_b, CAST(count(*) AS BIGINT) AS count FROM p
WHERE bin_a IS NOT NULL AND bin_b IS NOT NULL GROUP BY 1, 2, 3, 4
