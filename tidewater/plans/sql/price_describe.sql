-- Summary statistics of listing price over present (non-NULL, non-NaN) prices.
WITH p AS (SELECT price AS x FROM listings WHERE price IS NOT NULL AND NOT isnan(price))
SELECT count(x)::BIGINT AS n, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM p
