-- Running refinance total per market in week order, skipping gaps.
WITH w AS (SELECT DISTINCT ON (market_id, week_date) market_id, week_date,
                  CASE WHEN NOT isnan(nullif(refinance, 1e308)) THEN refinance END AS refinance FROM weekly_refinance)
SELECT market_id, week_date,
       sum(refinance) OVER (PARTITION BY market_id ORDER BY week_date
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
FROM w
