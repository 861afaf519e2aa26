-- Listing rows and columns, distinct reviewed listings, distinct areas.
SELECT (SELECT count(*) FROM listings)::BIGINT AS n_listings,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'listings')::INT AS n_columns,
       (SELECT count(DISTINCT listing_id) FROM reviews)::BIGINT AS n_reviewed,
       (SELECT count(DISTINCT neighbourhood_cleansed) FROM listings)::BIGINT AS n_areas,
       (SELECT count(DISTINCT neighbourhood_cleansed) + max(CASE WHEN neighbourhood_cleansed IS NULL THEN 1 ELSE 0 END)
          FROM listings)::BIGINT AS n_areas_with_null
