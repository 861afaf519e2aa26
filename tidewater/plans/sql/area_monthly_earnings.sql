-- Earnings from booked nights after 2022-12-20 per area and month; a night counts once.
WITH c AS (
  SELECT listing_id, try_strptime(date, '%Y-%m-%d')::DATE AS day, available = 'f' AS booked,
         TRY_CAST(replace(replace(trim(price), '$', ''), ',', '') AS DECIMAL(18, 2)) AS price
  FROM calendar),
nights AS (
  SELECT listing_id, day, bool_or(booked) AS booked, min(price) FILTER (booked) AS price
  FROM c WHERE day > DATE '2022-12-20' GROUP BY ALL)
SELECT l.neighbourhood_cleansed AS neighbourhood, date_trunc('month', day)::DATE AS month,
       count(DISTINCT listing_id)::BIGINT AS n_listings, (count(*) FILTER (booked))::BIGINT AS booked_nights,
       (count(*) FILTER (booked AND nights.price IS NULL))::BIGINT AS unpriced_nights,
       coalesce(sum(nights.price), 0)::DECIMAL(28, 2) AS earnings,
       coalesce(sum(nights.price), 0)::DOUBLE / count(DISTINCT listing_id) AS earnings_per_listing
FROM nights JOIN listings l ON l.id = listing_id GROUP BY ALL
