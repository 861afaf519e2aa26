-- Listings per 0.015625-degree cell and host identity.
SELECT CASE host_identity_verified WHEN 't' THEN 'verified' WHEN 'f' THEN 'unverified' ELSE 'NA' END AS host_identity,
       floor(latitude / 0.015625)::BIGINT AS cell_lat, floor(longitude / 0.015625)::BIGINT AS cell_lon, count(*)::BIGINT AS n
FROM listings WHERE isfinite(latitude) AND isfinite(longitude) GROUP BY ALL
