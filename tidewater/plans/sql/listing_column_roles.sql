-- Quantitative, qualitative or excluded role of each listings column.
WITH m AS (
  SELECT 'id' AS "column", 1 AS position, count(*) AS rows, count(*) FILTER (WHERE "id" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'listing_url' AS "column", 2 AS position, count(*) AS rows, count(*) FILTER (WHERE ("listing_url" IS NULL OR "listing_url" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'scrape_id' AS "column", 3 AS position, count(*) AS rows, count(*) FILTER (WHERE "scrape_id" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'last_scraped' AS "column", 4 AS position, count(*) AS rows, count(*) FILTER (WHERE ("last_scraped" IS NULL OR "last_scraped" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'name' AS "column", 5 AS position, count(*) AS rows, count(*) FILTER (WHERE ("name" IS NULL OR "name" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'description' AS "column", 6 AS position, count(*) AS rows, count(*) FILTER (WHERE ("description" IS NULL OR "description" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'neighborhood_overview' AS "column", 7 AS position, count(*) AS rows, count(*) FILTER (WHERE ("neighborhood_overview" IS NULL OR "neighborhood_overview" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_id' AS "column", 8 AS position, count(*) AS rows, count(*) FILTER (WHERE "host_id" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_url' AS "column", 9 AS position, count(*) AS rows, count(*) FILTER (WHERE ("host_url" IS NULL OR "host_url" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_name' AS "column", 10 AS position, count(*) AS rows, count(*) FILTER (WHERE ("host_name" IS NULL OR "host_name" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_since' AS "column", 11 AS position, count(*) AS rows, count(*) FILTER (WHERE ("host_since" IS NULL OR "host_since" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_about' AS "column", 12 AS position, count(*) AS rows, count(*) FILTER (WHERE ("host_about" IS NULL OR "host_about" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_response_time' AS "column", 13 AS position, count(*) AS rows, count(*) FILTER (WHERE ("host_response_time" IS NULL OR "host_response_time" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_response_rate' AS "column", 14 AS position, count(*) AS rows, count(*) FILTER (WHERE ("host_response_rate" IS NULL OR isnan("host_response_rate"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_acceptance_rate' AS "column", 15 AS position, count(*) AS rows, count(*) FILTER (WHERE ("host_acceptance_rate" IS NULL OR isnan("host_acceptance_rate"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_is_superhost' AS "column", 16 AS position, count(*) AS rows, count(*) FILTER (WHERE ("host_is_superhost" IS NULL OR "host_is_superhost" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_neighbourhood' AS "column", 17 AS position, count(*) AS rows, count(*) FILTER (WHERE ("host_neighbourhood" IS NULL OR "host_neighbourhood" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_listings_count' AS "column", 18 AS position, count(*) AS rows, count(*) FILTER (WHERE "host_listings_count" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_total_listings_count' AS "column", 19 AS position, count(*) AS rows, count(*) FILTER (WHERE "host_total_listings_count" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_verifications' AS "column", 20 AS position, count(*) AS rows, count(*) FILTER (WHERE ("host_verifications" IS NULL OR "host_verifications" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_has_profile_pic' AS "column", 21 AS position, count(*) AS rows, count(*) FILTER (WHERE ("host_has_profile_pic" IS NULL OR "host_has_profile_pic" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_identity_verified' AS "column", 22 AS position, count(*) AS rows, count(*) FILTER (WHERE ("host_identity_verified" IS NULL OR "host_identity_verified" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'neighbourhood' AS "column", 23 AS position, count(*) AS rows, count(*) FILTER (WHERE ("neighbourhood" IS NULL OR "neighbourhood" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'neighbourhood_cleansed' AS "column", 24 AS position, count(*) AS rows, count(*) FILTER (WHERE ("neighbourhood_cleansed" IS NULL OR "neighbourhood_cleansed" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'latitude' AS "column", 25 AS position, count(*) AS rows, count(*) FILTER (WHERE ("latitude" IS NULL OR isnan("latitude"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'longitude' AS "column", 26 AS position, count(*) AS rows, count(*) FILTER (WHERE ("longitude" IS NULL OR isnan("longitude"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'property_type' AS "column", 27 AS position, count(*) AS rows, count(*) FILTER (WHERE ("property_type" IS NULL OR "property_type" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'room_type' AS "column", 28 AS position, count(*) AS rows, count(*) FILTER (WHERE ("room_type" IS NULL OR "room_type" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'accommodates' AS "column", 29 AS position, count(*) AS rows, count(*) FILTER (WHERE "accommodates" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'bathrooms_text' AS "column", 30 AS position, count(*) AS rows, count(*) FILTER (WHERE ("bathrooms_text" IS NULL OR "bathrooms_text" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'beds' AS "column", 31 AS position, count(*) AS rows, count(*) FILTER (WHERE "beds" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'price' AS "column", 32 AS position, count(*) AS rows, count(*) FILTER (WHERE ("price" IS NULL OR isnan("price"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'minimum_nights' AS "column", 33 AS position, count(*) AS rows, count(*) FILTER (WHERE "minimum_nights" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'maximum_nights' AS "column", 34 AS position, count(*) AS rows, count(*) FILTER (WHERE "maximum_nights" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'has_availability' AS "column", 35 AS position, count(*) AS rows, count(*) FILTER (WHERE ("has_availability" IS NULL OR "has_availability" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'availability_60' AS "column", 36 AS position, count(*) AS rows, count(*) FILTER (WHERE "availability_60" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'availability_365' AS "column", 37 AS position, count(*) AS rows, count(*) FILTER (WHERE "availability_365" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'calendar_last_scraped' AS "column", 38 AS position, count(*) AS rows, count(*) FILTER (WHERE ("calendar_last_scraped" IS NULL OR "calendar_last_scraped" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'number_of_reviews' AS "column", 39 AS position, count(*) AS rows, count(*) FILTER (WHERE "number_of_reviews" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'number_of_reviews_ltm' AS "column", 40 AS position, count(*) AS rows, count(*) FILTER (WHERE "number_of_reviews_ltm" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'number_of_reviews_l30d' AS "column", 41 AS position, count(*) AS rows, count(*) FILTER (WHERE "number_of_reviews_l30d" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'first_review' AS "column", 42 AS position, count(*) AS rows, count(*) FILTER (WHERE ("first_review" IS NULL OR "first_review" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'last_review' AS "column", 43 AS position, count(*) AS rows, count(*) FILTER (WHERE ("last_review" IS NULL OR "last_review" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'review_scores_rating' AS "column", 44 AS position, count(*) AS rows, count(*) FILTER (WHERE ("review_scores_rating" IS NULL OR isnan("review_scores_rating"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'review_scores_accuracy' AS "column", 45 AS position, count(*) AS rows, count(*) FILTER (WHERE ("review_scores_accuracy" IS NULL OR isnan("review_scores_accuracy"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'review_scores_cleanliness' AS "column", 46 AS position, count(*) AS rows, count(*) FILTER (WHERE ("review_scores_cleanliness" IS NULL OR isnan("review_scores_cleanliness"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'review_scores_checkin' AS "column", 47 AS position, count(*) AS rows, count(*) FILTER (WHERE ("review_scores_checkin" IS NULL OR isnan("review_scores_checkin"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'review_scores_communication' AS "column", 48 AS position, count(*) AS rows, count(*) FILTER (WHERE ("review_scores_communication" IS NULL OR isnan("review_scores_communication"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'review_scores_location' AS "column", 49 AS position, count(*) AS rows, count(*) FILTER (WHERE ("review_scores_location" IS NULL OR isnan("review_scores_location"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'review_scores_value' AS "column", 50 AS position, count(*) AS rows, count(*) FILTER (WHERE ("review_scores_value" IS NULL OR isnan("review_scores_value"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'license' AS "column", 51 AS position, count(*) AS rows, count(*) FILTER (WHERE ("license" IS NULL OR "license" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'instant_bookable' AS "column", 52 AS position, count(*) AS rows, count(*) FILTER (WHERE ("instant_bookable" IS NULL OR "instant_bookable" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'calculated_host_listings_count' AS "column", 53 AS position, count(*) AS rows, count(*) FILTER (WHERE "calculated_host_listings_count" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'calculated_host_listings_count_entire_homes' AS "column", 54 AS position, count(*) AS rows, count(*) FILTER (WHERE "calculated_host_listings_count_entire_homes" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'calculated_host_listings_count_private_rooms' AS "column", 55 AS position, count(*) AS rows, count(*) FILTER (WHERE "calculated_host_listings_count_private_rooms" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'calculated_host_listings_count_shared_rooms' AS "column", 56 AS position, count(*) AS rows, count(*) FILTER (WHERE "calculated_host_listings_count_shared_rooms" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'reviews_per_month' AS "column", 57 AS position, count(*) AS rows, count(*) FILTER (WHERE ("reviews_per_month" IS NULL OR isnan("reviews_per_month"))) AS n_missing FROM listings
)
, top AS (SELECT "column" FROM m WHERE n_missing > 0 ORDER BY n_missing DESC, "column" ASC LIMIT 3),
cols AS (SELECT * FROM (VALUES ('id', 1, 'bigint'), ('listing_url', 2, 'string'), ('scrape_id', 3, 'bigint'), ('last_scraped', 4, 'string'), ('name', 5, 'string'), ('description', 6, 'string'), ('neighborhood_overview', 7, 'string'), ('host_id', 8, 'bigint'), ('host_url', 9, 'string'), ('host_name', 10, 'string'), ('host_since', 11, 'string'), ('host_about', 12, 'string'), ('host_response_time', 13, 'string'), ('host_response_rate', 14, 'double'), ('host_acceptance_rate', 15, 'double'), ('host_is_superhost', 16, 'string'), ('host_neighbourhood', 17, 'string'), ('host_listings_count', 18, 'int'), ('host_total_listings_count', 19, 'int'), ('host_verifications', 20, 'string'), ('host_has_profile_pic', 21, 'string'), ('host_identity_verified', 22, 'string'), ('neighbourhood', 23, 'string'), ('neighbourhood_cleansed', 24, 'string'), ('latitude', 25, 'double'), ('longitude', 26, 'double'), ('property_type', 27, 'string'), ('room_type', 28, 'string'), ('accommodates', 29, 'int'), ('bathrooms_text', 30, 'string'), ('beds', 31, 'int'), ('price', 32, 'double'), ('minimum_nights', 33, 'int'), ('maximum_nights', 34, 'int'), ('has_availability', 35, 'string'), ('availability_60', 36, 'int'), ('availability_365', 37, 'int'), ('calendar_last_scraped', 38, 'string'), ('number_of_reviews', 39, 'int'), ('number_of_reviews_ltm', 40, 'int'), ('number_of_reviews_l30d', 41, 'int'), ('first_review', 42, 'string'), ('last_review', 43, 'string'), ('review_scores_rating', 44, 'double'), ('review_scores_accuracy', 45, 'double'), ('review_scores_cleanliness', 46, 'double'), ('review_scores_checkin', 47, 'double'), ('review_scores_communication', 48, 'double'), ('review_scores_location', 49, 'double'), ('review_scores_value', 50, 'double'), ('license', 51, 'string'), ('instant_bookable', 52, 'string'), ('calculated_host_listings_count', 53, 'int'), ('calculated_host_listings_count_entire_homes', 54, 'int'), ('calculated_host_listings_count_private_rooms', 55, 'int'), ('calculated_host_listings_count_shared_rooms', 56, 'int'), ('reviews_per_month', 57, 'double')) t("column", position, type))
SELECT c."column",
  CASE WHEN c."column" IN (SELECT "column" FROM top) THEN 'excluded'
       WHEN c.type IN ('int', 'bigint', 'double')
            AND c."column" NOT IN ('id', 'scrape_id', 'host_id', 'latitude', 'longitude') THEN 'quantitative'
       WHEN c.type = 'string' AND c."column" NOT LIKE '%url%' AND c."column" NOT LIKE '%name%'
            AND c."column" NOT IN ('description', 'neighborhood_overview', 'host_about', 'host_since', 'first_review',
                                   'last_review', 'last_scraped', 'calendar_last_scraped') THEN 'qualitative'
       ELSE 'excluded' END AS role
FROM cols c
