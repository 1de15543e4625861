-- Per feature: the range trained on, and the weeks to be forecast outside it.
WITH w AS (SELECT DISTINCT ON (market_id, week_date) * FROM weekly_refinance),
l AS (UNPIVOT (SELECT market_id, week_date, CASE WHEN NOT isnan(nullif(refinance, 1e308)) THEN refinance END AS y, CAST(month_no AS DOUBLE) AS month_no,
      COLUMNS(* EXCLUDE (market_id, week_date, refinance, week_no, month_no, year_no)) FROM w)
      ON COLUMNS(* EXCLUDE (market_id, week_date, y)) INTO NAME feature VALUE v),
c AS (SELECT *, count(v) OVER (PARTITION BY market_id, week_date) = 11 AND y IS NOT NULL AS trained
      FROM l WHERE NOT isnan(nullif(v, 1e308))),
t AS (SELECT feature, min(v) AS lo, max(v) AS hi, avg(v) AS m, stddev_pop(v) AS s FROM c WHERE trained GROUP BY feature)
SELECT t.feature, lo AS train_min, hi AS train_max, count(v) AS n_forecast, count(CASE WHEN v < lo THEN 1 END) AS n_below,
       count(CASE WHEN v > hi THEN 1 END) AS n_above, CASE WHEN s > 0 THEN (avg(v) - m) / s END AS mean_shift
FROM t LEFT JOIN c ON c.feature = t.feature AND y IS NULL GROUP BY t.feature, lo, hi, m, s
