-- Pairwise-complete Pearson correlation of every ordered pair of numeric weekly columns.
WITH w AS (SELECT DISTINCT ON (market_id, week_date) * FROM weekly_refinance),
l AS (SELECT row_number() OVER () AS rid, * FROM w),
u AS (SELECT rid, name, CASE WHEN NOT isnan(nullif(v, 1e308)) THEN v END AS v FROM (
        SELECT rid, CAST(week_no AS DOUBLE) AS week_no, CAST(month_no AS DOUBLE) AS month_no,
               CAST(year_no AS DOUBLE) AS year_no, refinance, mortgage_rate, inflation, housing_price_index,
               treasury_yield, unemployment_rate, gdp, business_confidence_index, consumer_confidence_index,
               initial_unemployment_claim, disposable_income FROM l)
      UNPIVOT INCLUDE NULLS (v FOR name IN (week_no, month_no, year_no, refinance, mortgage_rate, inflation,
        housing_price_index, treasury_yield, unemployment_rate, gdp, business_confidence_index,
        consumer_confidence_index, initial_unemployment_claim, disposable_income))),
p AS (SELECT a.name AS column_a, b.name AS column_b, regr_count(b.v, a.v) AS n, regr_sxy(b.v, a.v) AS sxy,
             regr_sxx(b.v, a.v) AS sxx, regr_syy(b.v, a.v) AS syy
      FROM u a JOIN u b ON a.rid = b.rid GROUP BY 1, 2)
SELECT column_a, column_b, CAST(n AS BIGINT) AS n,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN
            CASE WHEN column_a = column_b THEN 1.0 ELSE greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END END AS r
FROM p
