-- Homes, areas, typical price and reviews of every host.
WITH areas AS (
  SELECT host_id, neighbourhood_cleansed AS area, count(*) AS n FROM listings GROUP BY ALL),
main AS (SELECT host_id, area FROM areas QUALIFY row_number() OVER (PARTITION BY host_id ORDER BY n DESC, area) = 1),
r AS (SELECT l.host_id, count(DISTINCT r.id) AS n FROM reviews r JOIN listings l ON l.id = r.listing_id GROUP BY ALL)
SELECT l.host_id, arg_min(host_name, id) FILTER (host_name IS NOT NULL) AS host_name, count(*)::BIGINT AS n_listings,
       count(DISTINCT neighbourhood_cleansed)::BIGINT AS n_areas, any_value(main.area) AS main_area,
       median(price) FILTER (NOT isnan(price)) AS median_price, coalesce(any_value(r.n), 0)::BIGINT AS n_reviews
FROM listings l JOIN main USING (host_id) LEFT JOIN r USING (host_id) GROUP BY l.host_id
