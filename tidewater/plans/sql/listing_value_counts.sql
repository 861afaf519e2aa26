-- Count and percent of all listings per value of seven columns, ranked within each column.
WITH long AS (
  SELECT 'neighbourhood' AS "column", neighbourhood AS value FROM listings
  UNION ALL SELECT 'neighbourhood_cleansed', neighbourhood_cleansed FROM listings
  UNION ALL SELECT 'room_type', room_type FROM listings
  UNION ALL SELECT 'property_type', property_type FROM listings
  UNION ALL SELECT 'bathrooms_text', bathrooms_text FROM listings
  UNION ALL SELECT 'host_is_superhost', host_is_superhost FROM listings
  UNION ALL SELECT 'host_identity_verified', host_identity_verified FROM listings),
c AS (SELECT "column", value, count(*)::BIGINT AS n FROM long WHERE value IS NOT NULL AND value <> '' GROUP BY ALL)
SELECT "column", value, n, round_even(100.0 * n / (SELECT count(*) FROM listings), 2) AS pct,
       row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value ASC)::INT AS rank
FROM c
