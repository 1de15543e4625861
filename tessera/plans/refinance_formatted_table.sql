-- Refinance weeks sorted by value, largest first, shown to two decimals.
WITH w AS (SELECT DISTINCT ON (market_id, week_date) market_id, week_date, refinance FROM weekly_refinance
           WHERE refinance IS NOT NULL AND NOT isnan(nullif(refinance, 1e308)))
SELECT CAST(row_number() OVER (ORDER BY refinance DESC, week_date, market_id) - 1 AS BIGINT) AS position,
       market_id, week_date, CAST(round(CAST(refinance AS DECIMAL(38, 10)), 2) AS VARCHAR) AS refinance_text
FROM w
