-- Ten cheapest and ten dearest areas by median price among areas with more than 100 priced listings.
WITH s AS (
  SELECT neighbourhood_cleansed AS neighbourhood,
         count(x)::BIGINT AS n, avg(x) AS mean,
         CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
         quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
  FROM (SELECT neighbourhood_cleansed, CASE WHEN isnan(price) THEN NULL ELSE price END AS x FROM listings)
  WHERE neighbourhood_cleansed IS NOT NULL
  GROUP BY neighbourhood_cleansed),
q AS (SELECT * FROM s WHERE n > 100 AND p50 IS NOT NULL),
c AS (SELECT 'cheapest' AS direction, row_number() OVER (ORDER BY p50 ASC, neighbourhood ASC)::INT AS rank, * FROM q),
d AS (SELECT 'dearest' AS direction, row_number() OVER (ORDER BY p50 DESC, neighbourhood ASC)::INT AS rank, * FROM q)
SELECT * FROM c WHERE rank <= 10
UNION ALL
SELECT * FROM d WHERE rank <= 10
