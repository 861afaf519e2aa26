-- Stretches of free nights after 2022-12-20 into which at least one stay fits.
WITH c AS (
  SELECT listing_id, try_strptime(date, '%Y-%m-%d')::DATE AS day, available = 't' AS free, minimum_nights,
         TRY_CAST(replace(replace(trim(price), '$', ''), ',', '') AS DECIMAL(18, 2)) AS price
  FROM calendar WHERE listing_id IN (SELECT id FROM listings)),
nights AS (
  SELECT listing_id, day, min(price) AS price, coalesce(max(minimum_nights), 1) AS need
  FROM c WHERE day > DATE '2022-12-20' GROUP BY ALL HAVING bool_and(free)),
starts AS (
  SELECT *, coalesce(day - lag(day) OVER (PARTITION BY listing_id ORDER BY day) <> 1, true) AS begins FROM nights),
runs AS (SELECT *, sum(begins::INT) OVER (PARTITION BY listing_id ORDER BY day) AS run FROM starts),
ends AS (SELECT *, max(day) OVER (PARTITION BY listing_id, run) AS last_day FROM runs)
SELECT listing_id, min(day) AS first_night, max(day) AS last_night, count(*)::INT AS nights,
       CASE WHEN count(price) = count(*) THEN sum(price)::DECIMAL(28, 2) END AS total_price
FROM ends GROUP BY listing_id, run HAVING bool_or(last_day - day + 1 >= need)
