-- Missing indicators on the straight line between neighbouring rows of the same market
-- (linear in row position within the market); leading gaps stay null, trailing gaps take the last value.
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
  FROM weekly_refinance),
p AS (SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY week_date) AS pos FROM w),
n AS (SELECT *,
  last_value(CASE WHEN mortgage_rate IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS mortgage_rate_pp,
  last_value(mortgage_rate IGNORE NULLS) OVER wp AS mortgage_rate_pv,
  first_value(CASE WHEN mortgage_rate IS NOT NULL THEN pos END IGNORE NULLS) OVER wn AS mortgage_rate_np,
  first_value(mortgage_rate IGNORE NULLS) OVER wn AS mortgage_rate_nv,
  last_value(CASE WHEN inflation IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS inflation_pp,
  last_value(inflation IGNORE NULLS) OVER wp AS inflation_pv,
  first_value(CASE WHEN inflation IS NOT NULL THEN pos END IGNORE NULLS) OVER wn AS inflation_np,
  first_value(inflation IGNORE NULLS) OVER wn AS inflation_nv,
  last_value(CASE WHEN housing_price_index IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS housing_price_index_pp,
  last_value(housing_price_index IGNORE NULLS) OVER wp AS housing_price_index_pv,
  first_value(CASE WHEN housing_price_index IS NOT NULL THEN pos END IGNORE NULLS) OVER wn AS housing_price_index_np,
  first_value(housing_price_index IGNORE NULLS) OVER wn AS housing_price_index_nv,
  last_value(CASE WHEN treasury_yield IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS treasury_yield_pp,
  last_value(treasury_yield IGNORE NULLS) OVER wp AS treasury_yield_pv,
  first_value(CASE WHEN treasury_yield IS NOT NULL THEN pos END IGNORE NULLS) OVER wn AS treasury_yield_np,
  first_value(treasury_yield IGNORE NULLS) OVER wn AS treasury_yield_nv,
  last_value(CASE WHEN unemployment_rate IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS unemployment_rate_pp,
  last_value(unemployment_rate IGNORE NULLS) OVER wp AS unemployment_rate_pv,
  first_value(CASE WHEN unemployment_rate IS NOT NULL THEN pos END IGNORE NULLS) OVER wn AS unemployment_rate_np,
  first_value(unemployment_rate IGNORE NULLS) OVER wn AS unemployment_rate_nv,
  last_value(CASE WHEN gdp IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS gdp_pp,
  last_value(gdp IGNORE NULLS) OVER wp AS gdp_pv,
  first_value(CASE WHEN gdp IS NOT NULL THEN pos END IGNORE NULLS) OVER wn AS gdp_np,
  first_value(gdp IGNORE NULLS) OVER wn AS gdp_nv,
  last_value(CASE WHEN business_confidence_index IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS business_confidence_index_pp,
  last_value(business_confidence_index IGNORE NULLS) OVER wp AS business_confidence_index_pv,
  first_value(CASE WHEN business_confidence_index IS NOT NULL THEN pos END IGNORE NULLS) OVER wn AS business_confidence_index_np,
  first_value(business_confidence_index IGNORE NULLS) OVER wn AS business_confidence_index_nv,
  last_value(CASE WHEN consumer_confidence_index IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS consumer_confidence_index_pp,
  last_value(consumer_confidence_index IGNORE NULLS) OVER wp AS consumer_confidence_index_pv,
  first_value(CASE WHEN consumer_confidence_index IS NOT NULL THEN pos END IGNORE NULLS) OVER wn AS consumer_confidence_index_np,
  first_value(consumer_confidence_index IGNORE NULLS) OVER wn AS consumer_confidence_index_nv,
  last_value(CASE WHEN initial_unemployment_claim IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS initial_unemployment_claim_pp,
  last_value(initial_unemployment_claim IGNORE NULLS) OVER wp AS initial_unemployment_claim_pv,
  first_value(CASE WHEN initial_unemployment_claim IS NOT NULL THEN pos END IGNORE NULLS) OVER wn AS initial_unemployment_claim_np,
  first_value(initial_unemployment_claim IGNORE NULLS) OVER wn AS initial_unemployment_claim_nv,
  last_value(CASE WHEN disposable_income IS NOT NULL THEN pos END IGNORE NULLS) OVER wp AS disposable_income_pp,
  last_value(disposable_income IGNORE NULLS) OVER wp AS disposable_income_pv,
  first_value(CASE WHEN disposable_income IS NOT NULL THEN pos END IGNORE NULLS) OVER wn AS disposable_income_np,
  first_value(disposable_income IGNORE NULLS) OVER wn AS disposable_income_nv
  FROM p
  WINDOW wp AS (PARTITION BY market_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wn AS (PARTITION BY market_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT market_id, week_date,
  CASE WHEN mortgage_rate IS NOT NULL THEN mortgage_rate WHEN mortgage_rate_pv IS NULL THEN NULL WHEN mortgage_rate_nv IS NULL THEN mortgage_rate_pv ELSE mortgage_rate_pv + (mortgage_rate_nv - mortgage_rate_pv) * (pos - mortgage_rate_pp) / (mortgage_rate_np - mortgage_rate_pp) END AS mortgage_rate,
  CASE WHEN inflation IS NOT NULL THEN inflation WHEN inflation_pv IS NULL THEN NULL WHEN inflation_nv IS NULL THEN inflation_pv ELSE inflation_pv + (inflation_nv - inflation_pv) * (pos - inflation_pp) / (inflation_np - inflation_pp) END AS inflation,
  CASE WHEN housing_price_index IS NOT NULL THEN housing_price_index WHEN housing_price_index_pv IS NULL THEN NULL WHEN housing_price_index_nv IS NULL THEN housing_price_index_pv ELSE housing_price_index_pv + (housing_price_index_nv - housing_price_index_pv) * (pos - housing_price_index_pp) / (housing_price_index_np - housing_price_index_pp) END AS housing_price_index,
  CASE WHEN treasury_yield IS NOT NULL THEN treasury_yield WHEN treasury_yield_pv IS NULL THEN NULL WHEN treasury_yield_nv IS NULL THEN treasury_yield_pv ELSE treasury_yield_pv + (treasury_yield_nv - treasury_yield_pv) * (pos - treasury_yield_pp) / (treasury_yield_np - treasury_yield_pp) END AS treasury_yield,
  CASE WHEN unemployment_rate IS NOT NULL THEN unemployment_rate WHEN unemployment_rate_pv IS NULL THEN NULL WHEN unemployment_rate_nv IS NULL THEN unemployment_rate_pv ELSE unemployment_rate_pv + (unemployment_rate_nv - unemployment_rate_pv) * (pos - unemployment_rate_pp) / (unemployment_rate_np - unemployment_rate_pp) END AS unemployment_rate,
  CASE WHEN gdp IS NOT NULL THEN gdp WHEN gdp_pv IS NULL THEN NULL WHEN gdp_nv IS NULL THEN gdp_pv ELSE gdp_pv + (gdp_nv - gdp_pv) * (pos - gdp_pp) / (gdp_np - gdp_pp) END AS gdp,
  CASE WHEN business_confidence_index IS NOT NULL THEN business_confidence_index WHEN business_confidence_index_pv IS NULL THEN NULL WHEN business_confidence_index_nv IS NULL THEN business_confidence_index_pv ELSE business_confidence_index_pv + (business_confidence_index_nv - business_confidence_index_pv) * (pos - business_confidence_index_pp) / (business_confidence_index_np - business_confidence_index_pp) END AS business_confidence_index,
  CASE WHEN consumer_confidence_index IS NOT NULL THEN consumer_confidence_index WHEN consumer_confidence_index_pv IS NULL THEN NULL WHEN consumer_confidence_index_nv IS NULL THEN consumer_confidence_index_pv ELSE consumer_confidence_index_pv + (consumer_confidence_index_nv - consumer_confidence_index_pv) * (pos - consumer_confidence_index_pp) / (consumer_confidence_index_np - consumer_confidence_index_pp) END AS consumer_confidence_index,
  CASE WHEN initial_unemployment_claim IS NOT NULL THEN initial_unemployment_claim WHEN initial_unemployment_claim_pv IS NULL THEN NULL WHEN initial_unemployment_claim_nv IS NULL THEN initial_unemployment_claim_pv ELSE initial_unemployment_claim_pv + (initial_unemployment_claim_nv - initial_unemployment_claim_pv) * (pos - initial_unemployment_claim_pp) / (initial_unemployment_claim_np - initial_unemployment_claim_pp) END AS initial_unemployment_claim,
  CASE WHEN disposable_income IS NOT NULL THEN disposable_income WHEN disposable_income_pv IS NULL THEN NULL WHEN disposable_income_nv IS NULL THEN disposable_income_pv ELSE disposable_income_pv + (disposable_income_nv - disposable_income_pv) * (pos - disposable_income_pp) / (disposable_income_np - disposable_income_pp) END AS disposable_income
FROM n
