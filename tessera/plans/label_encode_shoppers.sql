-- Codes of each demographic value in binary order, per column.
WITH v AS (SELECT 'gender' AS column_name, gender AS value FROM shoppers
           UNION SELECT 'city', city FROM shoppers UNION SELECT 'membership', membership FROM shoppers
           UNION SELECT 'occupation', occupation FROM shoppers)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM v WHERE value IS NOT NULL
