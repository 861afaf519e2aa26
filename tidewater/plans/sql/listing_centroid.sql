-- Mean latitude and longitude, each over its own non-NULL values.
SELECT avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude,
       count(latitude)::BIGINT AS n_latitude, count(longitude)::BIGINT AS n_longitude
FROM listings
