-- Ten listings with most reviews, with host, area and coordinates.
WITH r AS (SELECT listing_id, count(*)::BIGINT AS n_reviews FROM reviews GROUP BY listing_id),
m AS (
  SELECT l.id AS listing_id, l.host_name, l.neighbourhood_cleansed AS neighbourhood, l.latitude, l.longitude, r.n_reviews
  FROM r JOIN listings l ON l.id = r.listing_id
  WHERE l.host_name IS NOT NULL AND l.neighbourhood_cleansed IS NOT NULL)
SELECT *, row_number() OVER (ORDER BY n_reviews DESC, listing_id ASC)::INT AS rank
FROM m QUALIFY rank <= 10
