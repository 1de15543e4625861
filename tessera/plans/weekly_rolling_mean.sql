-- Three-row trailing mean of refinance per market, null unless all three rows have a value.
WITH w AS (SELECT DISTINCT ON (market_id, week_date) market_id, week_date,
                  CASE WHEN NOT isnan(nullif(refinance, 1e308)) THEN refinance END AS refinance FROM weekly_refinance)
SELECT market_id, week_date,
       CASE WHEN count(*) OVER w = 3 AND count(refinance) OVER w = 3 THEN avg(refinance) OVER w END AS rolling_mean
FROM w WINDOW w AS (PARTITION BY market_id ORDER BY week_date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
