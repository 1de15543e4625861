-- Shopper figures centred and scaled by population mean and deviation.
WITH s AS (SELECT DISTINCT customer_id,
  CASE WHEN NOT isnan(nullif(age, 1e308)) THEN age END AS age, CASE WHEN NOT isnan(nullif(income, 1e308)) THEN income END AS income,
  CASE WHEN NOT isnan(nullif(budget, 1e308)) THEN budget END AS budget,
  CASE WHEN NOT isnan(nullif(spending_score, 1e308)) THEN spending_score END AS spending_score,
  CASE WHEN NOT isnan(nullif(savings, 1e308)) THEN savings END AS savings FROM (SELECT DISTINCT * FROM shoppers)),
m AS (SELECT avg(age) AS ma, coalesce(nullif(stddev_pop(age), 0), 1) AS sa, avg(income) AS mi,
             coalesce(nullif(stddev_pop(income), 0), 1) AS si, avg(budget) AS mb,
             coalesce(nullif(stddev_pop(budget), 0), 1) AS sb, avg(spending_score) AS ms,
             coalesce(nullif(stddev_pop(spending_score), 0), 1) AS ss, avg(savings) AS mv,
             coalesce(nullif(stddev_pop(savings), 0), 1) AS sv FROM s)
SELECT customer_id, (age - ma) / sa AS age, (income - mi) / si AS income, (budget - mb) / sb AS budget,
       (spending_score - ms) / ss AS spending_score, (savings - mv) / sv AS savings
FROM s, m
