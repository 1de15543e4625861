-- Per market: expected, present and missing weeks, repeated rows, weeks without refinance.
WITH span AS (SELECT CAST(date_diff('day', min(week_date), max(week_date)) / 7 AS BIGINT) + 1 AS n FROM weekly_refinance),
per AS (SELECT market_id, count(*) AS n_rows, count(DISTINCT week_date) AS n_present FROM weekly_refinance GROUP BY 1),
d AS (SELECT DISTINCT ON (market_id, week_date) market_id, refinance FROM weekly_refinance),
r AS (SELECT market_id, count(*) FILTER (WHERE refinance IS NULL OR isnan(nullif(refinance, 1e308))) AS n_missing
      FROM d GROUP BY 1)
SELECT per.market_id, span.n AS n_weeks_expected, CAST(per.n_present AS BIGINT) AS n_weeks_present,
       CAST(span.n - per.n_present AS BIGINT) AS n_weeks_missing,
       CAST(per.n_rows - per.n_present AS BIGINT) AS n_repeated_rows, CAST(r.n_missing AS BIGINT) AS n_missing_refinance
FROM per JOIN r ON per.market_id = r.market_id, span
