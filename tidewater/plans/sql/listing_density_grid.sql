-- Listings per 0.015625-degree cell, per host type and for all hosts.
WITH g AS (
  SELECT CASE host_is_superhost WHEN 't' THEN 'super host' WHEN 'f' THEN 'normal host' ELSE 'NA' END AS host_type,
         floor(latitude / 0.015625)::BIGINT AS cell_lat, floor(longitude / 0.015625)::BIGINT AS cell_lon
  FROM listings WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT host_type, cell_lat, cell_lon, count(*)::BIGINT AS n FROM g GROUP BY ALL
UNION ALL
SELECT 'all', cell_lat, cell_lon, count(*)::BIGINT FROM g GROUP BY cell_lat, cell_lon
