-- Missing indicator values replaced by each indicator's median over the table.
WITH w AS (SELECT DISTINCT ON (market_id, week_date) * FROM weekly_refinance),
c AS (SELECT market_id, week_date,
  CASE WHEN NOT isnan(nullif(mortgage_rate, 1e308)) THEN mortgage_rate END AS mortgage_rate,
  CASE WHEN NOT isnan(nullif(inflation, 1e308)) THEN inflation END AS inflation,
  CASE WHEN NOT isnan(nullif(housing_price_index, 1e308)) THEN housing_price_index END AS housing_price_index,
  CASE WHEN NOT isnan(nullif(treasury_yield, 1e308)) THEN treasury_yield END AS treasury_yield,
  CASE WHEN NOT isnan(nullif(unemployment_rate, 1e308)) THEN unemployment_rate END AS unemployment_rate,
  CASE WHEN NOT isnan(nullif(gdp, 1e308)) THEN gdp END AS gdp,
  CASE WHEN NOT isnan(nullif(business_confidence_index, 1e308)) THEN business_confidence_index END AS business_confidence_index,
  CASE WHEN NOT isnan(nullif(consumer_confidence_index, 1e308)) THEN consumer_confidence_index END AS consumer_confidence_index,
  CASE WHEN NOT isnan(nullif(initial_unemployment_claim, 1e308)) THEN initial_unemployment_claim END AS initial_unemployment_claim,
  CASE WHEN NOT isnan(nullif(disposable_income, 1e308)) THEN disposable_income END AS disposable_income FROM w),
m AS (SELECT median(mortgage_rate) AS a, median(inflation) AS b, median(housing_price_index) AS c2,
             median(treasury_yield) AS d, median(unemployment_rate) AS e, median(gdp) AS f,
             median(business_confidence_index) AS g, median(consumer_confidence_index) AS h,
             median(initial_unemployment_claim) AS i, median(disposable_income) AS j FROM c)
SELECT market_id, week_date, coalesce(mortgage_rate, a) AS mortgage_rate, coalesce(inflation, b) AS inflation,
  coalesce(housing_price_index, c2) AS housing_price_index, coalesce(treasury_yield, d) AS treasury_yield,
  coalesce(unemployment_rate, e) AS unemployment_rate, coalesce(gdp, f) AS gdp,
  coalesce(business_confidence_index, g) AS business_confidence_index,
  coalesce(consumer_confidence_index, h) AS consumer_confidence_index,
  coalesce(initial_unemployment_claim, i) AS initial_unemployment_claim,
  coalesce(disposable_income, j) AS disposable_income
FROM c, m
