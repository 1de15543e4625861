-- Five error metrics of the price line on the listings it was fitted to.
WITH h AS (SELECT DISTINCT ON (listing_id) area_sqft AS x, price_lakhs AS y FROM house_listings
           WHERE area_sqft IS NOT NULL AND NOT isnan(nullif(area_sqft, 1e308)) AND price_lakhs IS NOT NULL AND NOT isnan(nullif(price_lakhs, 1e308))),
f AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM h),
p AS (SELECT y, intercept + slope * x AS p FROM h, f)
SELECT avg(abs(y - p)) AS mae, avg(power(y - p, 2)) AS mse, sqrt(avg(power(y - p, 2))) AS rmse,
       avg(abs(y - p) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
       CASE WHEN var_pop(y) > 0 THEN 1 - avg(power(y - p, 2)) / var_pop(y)
            WHEN avg(power(y - p, 2)) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM p
