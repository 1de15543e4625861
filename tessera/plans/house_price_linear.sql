-- Least-squares line of price on area over distinct priced listings, with r2.
WITH h AS (SELECT DISTINCT ON (listing_id) area_sqft AS x, price_lakhs AS y FROM house_listings
           WHERE area_sqft IS NOT NULL AND NOT isnan(nullif(area_sqft, 1e308)) AND price_lakhs IS NOT NULL AND NOT isnan(nullif(price_lakhs, 1e308))),
f AS (SELECT count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM h),
e AS (SELECT sum(power(y - (intercept + slope * x), 2)) AS rss, sum(power(y - (SELECT avg(y) FROM h), 2)) AS tss
      FROM h, f)
SELECT CAST(n AS BIGINT) AS n, slope, intercept,
       CASE WHEN tss > 0 THEN 1 - rss / tss WHEN rss = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM f, e
