-- Price statistics per area; an area with no present price has n = 0 and NULL statistics.
SELECT neighbourhood_cleansed AS neighbourhood,
       count(x)::BIGINT AS n, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM (SELECT neighbourhood_cleansed, CASE WHEN isnan(price) THEN NULL ELSE price END AS x FROM listings)
WHERE neighbourhood_cleansed IS NOT NULL
GROUP BY neighbourhood_cleansed
