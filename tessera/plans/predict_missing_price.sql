-- Prices from the price-on-area line for distinct listings without one.
WITH d AS (SELECT DISTINCT ON (listing_id) * FROM house_listings),
h AS (SELECT area_sqft AS x, price_lakhs AS y FROM d
      WHERE area_sqft IS NOT NULL AND NOT isnan(nullif(area_sqft, 1e308)) AND price_lakhs IS NOT NULL AND NOT isnan(nullif(price_lakhs, 1e308))),
f AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM h)
SELECT listing_id, area_sqft, listed_on,
       CASE WHEN area_sqft IS NOT NULL AND NOT isnan(nullif(area_sqft, 1e308)) THEN intercept + slope * area_sqft END AS predicted_price_lakhs
FROM d, f WHERE price_lakhs IS NULL OR isnan(nullif(price_lakhs, 1e308))
