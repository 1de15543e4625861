-- Equal refinance bins: thirty, and as many as the values' number and spread suggest.
WITH v AS (SELECT refinance AS v FROM weekly_refinance WHERE abs(nullif(refinance, 1e308)) < 'infinity'::DOUBLE),
s AS (SELECT count(*) AS m, min(v) AS lo, max(v) AS hi, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM v),
k AS (SELECT 'report' AS binning, CASE WHEN lo = hi THEN 1 ELSE 30 END AS k, lo, hi FROM s WHERE m > 0
      UNION ALL
      SELECT 'auto', CASE WHEN lo = hi THEN 1 ELSE CAST(ceil(greatest(log2(m) + 1, CASE WHEN iqr > 0 THEN (hi - lo) * cbrt(m) / (2 * iqr) ELSE 0 END)) AS INTEGER) END, lo, hi
      FROM s WHERE m > 0),
b AS (SELECT binning, k, CAST(unnest(range(1, k + 1)) AS INTEGER) AS bin, lo, (hi - lo) / k AS w, hi FROM k),
e AS (SELECT binning, bin, lo + (bin - 1) * w AS lower, CASE WHEN bin = k THEN hi ELSE lo + bin * w END AS upper, bin = k AS last FROM b)
SELECT binning, bin, lower, upper, count(v) AS count
FROM e LEFT JOIN v ON v >= lower AND (v < upper OR last) GROUP BY binning, bin, lower, upper
