-- Booked share of listing-days after 2022-12-20 per area and week.
WITH c AS (
  SELECT listing_id, date_trunc('week', try_strptime(date, '%Y-%m-%d'))::DATE AS week,
         CASE WHEN available = 't' THEN 1 ELSE 0 END AS a
  FROM calendar WHERE try_strptime(date, '%Y-%m-%d')::DATE > DATE '2022-12-20')
SELECT l.neighbourhood_cleansed AS neighbourhood, c.week, count(*)::BIGINT AS days, sum(c.a)::BIGINT AS available_days,
       1.0 - sum(c.a) / count(*) AS booked_share
FROM c JOIN listings l ON l.id = c.listing_id
WHERE l.neighbourhood_cleansed IS NOT NULL
GROUP BY ALL
