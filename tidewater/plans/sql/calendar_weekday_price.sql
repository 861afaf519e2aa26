-- Weekday price profile of available listing-days after 2022-12-20.
WITH c AS (
  SELECT try_strptime(date, '%Y-%m-%d')::DATE AS d,
         TRY_CAST(regexp_replace(trim(price), '[$,]', '', 'g') AS DECIMAL(18,2))::DOUBLE AS p
  FROM calendar WHERE available = 't')
SELECT dayname(d) AS weekday, (dayofweek(d) + 1)::INT AS day_of_week, count(*)::BIGINT AS n,
       avg(p) AS mean_price, quantile_cont(p, 0.5) AS median_price
FROM c WHERE d > DATE '2022-12-20' AND p IS NOT NULL
GROUP BY ALL
