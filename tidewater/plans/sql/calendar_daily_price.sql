-- Mean price (truncated) per date after 2022-12-20 of available days of two-guest listings.
WITH c AS (
  SELECT try_strptime(c.date, '%Y-%m-%d')::DATE AS d,
         TRY_CAST(regexp_replace(trim(c.price), '[$,]', '', 'g') AS DECIMAL(18,2)) AS p
  FROM calendar c
  WHERE c.available = 't' AND c.listing_id IN (SELECT id FROM listings WHERE accommodates = 2))
SELECT d AS date, dayname(d) AS weekday, trunc(avg(p))::BIGINT AS avg_price, count(*)::BIGINT AS n
FROM c WHERE d > DATE '2022-12-20' AND p IS NOT NULL
GROUP BY d
