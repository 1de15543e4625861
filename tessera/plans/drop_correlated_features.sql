-- Feature pairs (a before b) with |r| above 0.9; the later feature is the one to drop.
WITH w AS (SELECT DISTINCT ON (market_id, week_date) * FROM weekly_refinance),
l AS (SELECT row_number() OVER () AS rid, * FROM w),
u AS (SELECT rid, name, CASE WHEN NOT isnan(nullif(v, 1e308)) THEN v END AS v FROM (
        SELECT rid, CAST(week_no AS DOUBLE) AS week_no, CAST(month_no AS DOUBLE) AS month_no,
               CAST(year_no AS DOUBLE) AS year_no, mortgage_rate, inflation, housing_price_index, treasury_yield,
               unemployment_rate, gdp, business_confidence_index, consumer_confidence_index,
               initial_unemployment_claim, disposable_income FROM l)
      UNPIVOT INCLUDE NULLS (v FOR name IN (week_no, month_no, year_no, mortgage_rate, inflation, housing_price_index,
        treasury_yield, unemployment_rate, gdp, business_confidence_index, consumer_confidence_index,
        initial_unemployment_claim, disposable_income))),
o(name, pos) AS (VALUES ('week_no', 0), ('month_no', 1), ('year_no', 2), ('mortgage_rate', 3), ('inflation', 4),
  ('housing_price_index', 5), ('treasury_yield', 6), ('unemployment_rate', 7), ('gdp', 8),
  ('business_confidence_index', 9), ('consumer_confidence_index', 10), ('initial_unemployment_claim', 11),
  ('disposable_income', 12)),
p AS (SELECT a.name AS feature_a, b.name AS feature_b, regr_count(b.v, a.v) AS n, regr_sxy(b.v, a.v) AS sxy,
             regr_sxx(b.v, a.v) AS sxx, regr_syy(b.v, a.v) AS syy
      FROM u a JOIN u b ON a.rid = b.rid JOIN o oa ON oa.name = a.name JOIN o ob ON ob.name = b.name
      WHERE oa.pos < ob.pos GROUP BY 1, 2),
r AS (SELECT feature_a, feature_b,
             CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS r
      FROM p)
SELECT feature_a, feature_b, r, feature_b AS dropped FROM r WHERE abs(r) > 0.9
