-- Missing indicator values taken from the next later week of the same market.
WITH w AS (SELECT DISTINCT ON (market_id, week_date) market_id, week_date,
  CASE WHEN NOT isnan(nullif(mortgage_rate, 1e308)) THEN mortgage_rate END AS mortgage_rate,
  CASE WHEN NOT isnan(nullif(inflation, 1e308)) THEN inflation END AS inflation,
  CASE WHEN NOT isnan(nullif(housing_price_index, 1e308)) THEN housing_price_index END AS housing_price_index,
  CASE WHEN NOT isnan(nullif(treasury_yield, 1e308)) THEN treasury_yield END AS treasury_yield,
  CASE WHEN NOT isnan(nullif(unemployment_rate, 1e308)) THEN unemployment_rate END AS unemployment_rate,
  CASE WHEN NOT isnan(nullif(gdp, 1e308)) THEN gdp END AS gdp,
  CASE WHEN NOT isnan(nullif(business_confidence_index, 1e308)) THEN business_confidence_index END AS business_confidence_index,
  CASE WHEN NOT isnan(nullif(consumer_confidence_index, 1e308)) THEN consumer_confidence_index END AS consumer_confidence_index,
  CASE WHEN NOT isnan(nullif(initial_unemployment_claim, 1e308)) THEN initial_unemployment_claim END AS initial_unemployment_claim,
  CASE WHEN NOT isnan(nullif(disposable_income, 1e308)) THEN disposable_income END AS disposable_income
  FROM weekly_refinance)
SELECT market_id, week_date,
  first_value(mortgage_rate IGNORE NULLS) OVER w AS mortgage_rate,
  first_value(inflation IGNORE NULLS) OVER w AS inflation,
  first_value(housing_price_index IGNORE NULLS) OVER w AS housing_price_index,
  first_value(treasury_yield IGNORE NULLS) OVER w AS treasury_yield,
  first_value(unemployment_rate IGNORE NULLS) OVER w AS unemployment_rate,
  first_value(gdp IGNORE NULLS) OVER w AS gdp,
  first_value(business_confidence_index IGNORE NULLS) OVER w AS business_confidence_index,
  first_value(consumer_confidence_index IGNORE NULLS) OVER w AS consumer_confidence_index,
  first_value(initial_unemployment_claim IGNORE NULLS) OVER w AS initial_unemployment_claim,
  first_value(disposable_income IGNORE NULLS) OVER w AS disposable_income
FROM w
WINDOW w AS (PARTITION BY market_id ORDER BY week_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
