-- Report tiles over refinance: count of all rows, then statistics of present values.
WITH v AS (SELECT CASE WHEN NOT isnan(nullif(refinance, 1e308)) THEN refinance END AS v FROM weekly_refinance),
s AS (SELECT count(*) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS lo, quantile_cont(v, 0.25) AS q1,
             quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3, max(v) AS hi FROM v)
SELECT 'count' AS metric, CAST(n AS DOUBLE) AS value FROM s UNION ALL SELECT 'mean', mean FROM s
UNION ALL SELECT 'std', std FROM s UNION ALL SELECT 'min', lo FROM s UNION ALL SELECT 'q25', q1 FROM s
UNION ALL SELECT 'median', q2 FROM s UNION ALL SELECT 'q75', q3 FROM s UNION ALL SELECT 'max', hi FROM s
