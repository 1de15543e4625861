-- The ten highest and ten lowest refinance weeks, ties by earlier week then market.
WITH w AS (SELECT DISTINCT ON (market_id, week_date) market_id, week_date, refinance FROM weekly_refinance
           WHERE refinance IS NOT NULL AND NOT isnan(nullif(refinance, 1e308)))
SELECT * FROM (SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY refinance DESC, week_date, market_id) AS INTEGER) AS rank,
                      market_id, week_date, refinance FROM w) WHERE rank <= 10
UNION ALL
SELECT * FROM (SELECT 'bottom' AS side,
                      CAST(row_number() OVER (ORDER BY refinance, week_date, market_id) AS INTEGER) AS rank,
                      market_id, week_date, refinance FROM w) WHERE rank <= 10
