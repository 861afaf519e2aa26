-- Strongly correlated feature pairs, both directions, without self-pairs.
WITH top_property AS (SELECT property_type AS v FROM listings WHERE property_type IS NOT NULL
                 GROUP BY 1 ORDER BY count(*) DESC, v ASC LIMIT 10),
top_bath AS (SELECT bathrooms_text AS v FROM listings WHERE bathrooms_text IS NOT NULL
             GROUP BY 1 ORDER BY count(*) DESC, v ASC LIMIT 8),
prepared AS (
  SELECT id, host_id, price,
    coalesce(neighbourhood_cleansed, 'NA') AS neighbourhood,
    coalesce(CASE host_is_superhost WHEN 't' THEN 'super host' WHEN 'f' THEN 'normal host' END, 'NA') AS host_type,
    coalesce(CASE host_identity_verified WHEN 't' THEN 'verified' WHEN 'f' THEN 'unverified' END, 'NA') AS host_identity,
    coalesce(CASE host_has_profile_pic WHEN 't' THEN 'true' WHEN 'f' THEN 'false' END, 'NA') AS host_profile_pic,
    coalesce(CASE instant_bookable WHEN 't' THEN 'true' WHEN 'f' THEN 'false' END, 'NA') AS instant_bookable_,
    coalesce(CASE has_availability WHEN 't' THEN 'true' WHEN 'f' THEN 'false' END, 'NA') AS has_availability_,
    CASE WHEN property_type IN (SELECT v FROM top_property) THEN property_type ELSE 'Other' END AS property_type,
    CASE WHEN bathrooms_text IN (SELECT v FROM top_bath) THEN bathrooms_text ELSE 'Other' END AS bathrooms_text_clean,
    coalesce(room_type, 'NA') AS room_type,
    coalesce(host_response_time, 'NA') AS host_response_time,
    coalesce(host_neighbourhood, 'NA') AS host_neighbourhood,
    coalesce(host_verifications, 'NA') AS host_verifications,
    date_diff('day', try_strptime(coalesce(nullif(host_since, ''), '1/1/2014'), '%m/%d/%Y')::DATE, DATE '2022-12-20')::INT AS days_on_site,
    date_diff('day', try_strptime(coalesce(nullif(first_review, ''), '1/1/2014'), '%m/%d/%Y')::DATE, DATE '2022-12-20')::INT AS days_from_first_review,
    date_diff('day', try_strptime(coalesce(nullif(last_review, ''), '1/1/2014'), '%m/%d/%Y')::DATE, DATE '2022-12-20')::INT AS days_from_last_review,
    accommodates, beds, latitude, longitude
  FROM listings),
miss AS (
  SELECT 'id' AS col, count(*) FILTER (WHERE "id" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'listing_url' AS col, count(*) FILTER (WHERE ("listing_url" IS NULL OR "listing_url" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'scrape_id' AS col, count(*) FILTER (WHERE "scrape_id" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'last_scraped' AS col, count(*) FILTER (WHERE ("last_scraped" IS NULL OR "last_scraped" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'name' AS col, count(*) FILTER (WHERE ("name" IS NULL OR "name" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'description' AS col, count(*) FILTER (WHERE ("description" IS NULL OR "description" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'neighborhood_overview' AS col, count(*) FILTER (WHERE ("neighborhood_overview" IS NULL OR "neighborhood_overview" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_id' AS col, count(*) FILTER (WHERE "host_id" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_url' AS col, count(*) FILTER (WHERE ("host_url" IS NULL OR "host_url" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_name' AS col, count(*) FILTER (WHERE ("host_name" IS NULL OR "host_name" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_since' AS col, count(*) FILTER (WHERE ("host_since" IS NULL OR "host_since" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_about' AS col, count(*) FILTER (WHERE ("host_about" IS NULL OR "host_about" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_response_time' AS col, count(*) FILTER (WHERE ("host_response_time" IS NULL OR "host_response_time" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_response_rate' AS col, count(*) FILTER (WHERE ("host_response_rate" IS NULL OR isnan("host_response_rate"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_acceptance_rate' AS col, count(*) FILTER (WHERE ("host_acceptance_rate" IS NULL OR isnan("host_acceptance_rate"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_is_superhost' AS col, count(*) FILTER (WHERE ("host_is_superhost" IS NULL OR "host_is_superhost" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_neighbourhood' AS col, count(*) FILTER (WHERE ("host_neighbourhood" IS NULL OR "host_neighbourhood" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_listings_count' AS col, count(*) FILTER (WHERE "host_listings_count" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_total_listings_count' AS col, count(*) FILTER (WHERE "host_total_listings_count" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_verifications' AS col, count(*) FILTER (WHERE ("host_verifications" IS NULL OR "host_verifications" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_has_profile_pic' AS col, count(*) FILTER (WHERE ("host_has_profile_pic" IS NULL OR "host_has_profile_pic" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'host_identity_verified' AS col, count(*) FILTER (WHERE ("host_identity_verified" IS NULL OR "host_identity_verified" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'neighbourhood' AS col, count(*) FILTER (WHERE ("neighbourhood" IS NULL OR "neighbourhood" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'neighbourhood_cleansed' AS col, count(*) FILTER (WHERE ("neighbourhood_cleansed" IS NULL OR "neighbourhood_cleansed" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'latitude' AS col, count(*) FILTER (WHERE ("latitude" IS NULL OR isnan("latitude"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'longitude' AS col, count(*) FILTER (WHERE ("longitude" IS NULL OR isnan("longitude"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'property_type' AS col, count(*) FILTER (WHERE ("property_type" IS NULL OR "property_type" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'room_type' AS col, count(*) FILTER (WHERE ("room_type" IS NULL OR "room_type" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'accommodates' AS col, count(*) FILTER (WHERE "accommodates" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'bathrooms_text' AS col, count(*) FILTER (WHERE ("bathrooms_text" IS NULL OR "bathrooms_text" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'beds' AS col, count(*) FILTER (WHERE "beds" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'price' AS col, count(*) FILTER (WHERE ("price" IS NULL OR isnan("price"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'minimum_nights' AS col, count(*) FILTER (WHERE "minimum_nights" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'maximum_nights' AS col, count(*) FILTER (WHERE "maximum_nights" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'has_availability' AS col, count(*) FILTER (WHERE ("has_availability" IS NULL OR "has_availability" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'availability_60' AS col, count(*) FILTER (WHERE "availability_60" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'availability_365' AS col, count(*) FILTER (WHERE "availability_365" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'calendar_last_scraped' AS col, count(*) FILTER (WHERE ("calendar_last_scraped" IS NULL OR "calendar_last_scraped" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'number_of_reviews' AS col, count(*) FILTER (WHERE "number_of_reviews" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'number_of_reviews_ltm' AS col, count(*) FILTER (WHERE "number_of_reviews_ltm" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'number_of_reviews_l30d' AS col, count(*) FILTER (WHERE "number_of_reviews_l30d" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'first_review' AS col, count(*) FILTER (WHERE ("first_review" IS NULL OR "first_review" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'last_review' AS col, count(*) FILTER (WHERE ("last_review" IS NULL OR "last_review" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'review_scores_rating' AS col, count(*) FILTER (WHERE ("review_scores_rating" IS NULL OR isnan("review_scores_rating"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'review_scores_accuracy' AS col, count(*) FILTER (WHERE ("review_scores_accuracy" IS NULL OR isnan("review_scores_accuracy"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'review_scores_cleanliness' AS col, count(*) FILTER (WHERE ("review_scores_cleanliness" IS NULL OR isnan("review_scores_cleanliness"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'review_scores_checkin' AS col, count(*) FILTER (WHERE ("review_scores_checkin" IS NULL OR isnan("review_scores_checkin"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'review_scores_communication' AS col, count(*) FILTER (WHERE ("review_scores_communication" IS NULL OR isnan("review_scores_communication"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'review_scores_location' AS col, count(*) FILTER (WHERE ("review_scores_location" IS NULL OR isnan("review_scores_location"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'review_scores_value' AS col, count(*) FILTER (WHERE ("review_scores_value" IS NULL OR isnan("review_scores_value"))) AS n_missing FROM listings
  UNION ALL
  SELECT 'license' AS col, count(*) FILTER (WHERE ("license" IS NULL OR "license" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'instant_bookable' AS col, count(*) FILTER (WHERE ("instant_bookable" IS NULL OR "instant_bookable" = '')) AS n_missing FROM listings
  UNION ALL
  SELECT 'calculated_host_listings_count' AS col, count(*) FILTER (WHERE "calculated_host_listings_count" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'calculated_host_listings_count_entire_homes' AS col, count(*) FILTER (WHERE "calculated_host_listings_count_entire_homes" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'calculated_host_listings_count_private_rooms' AS col, count(*) FILTER (WHERE "calculated_host_listings_count_private_rooms" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'calculated_host_listings_count_shared_rooms' AS col, count(*) FILTER (WHERE "calculated_host_listings_count_shared_rooms" IS NULL) AS n_missing FROM listings
  UNION ALL
  SELECT 'reviews_per_month' AS col, count(*) FILTER (WHERE ("reviews_per_month" IS NULL OR isnan("reviews_per_month"))) AS n_missing FROM listings),
dropped AS (SELECT col FROM miss WHERE n_missing > 0 ORDER BY n_missing DESC, col ASC LIMIT 3),
features AS (SELECT feature FROM (VALUES ('host_response_rate'), ('host_acceptance_rate'), ('host_listings_count'), ('host_total_listings_count'), ('accommodates'), ('beds'), ('price'), ('minimum_nights'), ('maximum_nights'), ('availability_60'), ('availability_365'), ('number_of_reviews'), ('number_of_reviews_ltm'), ('number_of_reviews_l30d'), ('review_scores_rating'), ('review_scores_accuracy'), ('review_scores_cleanliness'), ('review_scores_checkin'), ('review_scores_communication'), ('review_scores_location'), ('review_scores_value'), ('calculated_host_listings_count'), ('calculated_host_listings_count_entire_homes'), ('calculated_host_listings_count_private_rooms'), ('calculated_host_listings_count_shared_rooms'), ('reviews_per_month'), ('days_on_site'), ('days_from_first_review'), ('days_from_last_review')) t(feature)
  WHERE feature IN ('days_on_site', 'days_from_first_review', 'days_from_last_review', 'price')
     OR feature NOT IN (SELECT col FROM dropped)),
wide AS (SELECT l.*, p.days_on_site, p.days_from_first_review, p.days_from_last_review
         FROM listings l JOIN prepared p USING (id)),
long_all AS (SELECT id, feature, x FROM (UNPIVOT (SELECT id, "host_response_rate"::DOUBLE AS "host_response_rate", "host_acceptance_rate"::DOUBLE AS "host_acceptance_rate", "host_listings_count"::DOUBLE AS "host_listings_count", "host_total_listings_count"::DOUBLE AS "host_total_listings_count", "accommodates"::DOUBLE AS "accommodates", "beds"::DOUBLE AS "beds", "price"::DOUBLE AS "price", "minimum_nights"::DOUBLE AS "minimum_nights", "maximum_nights"::DOUBLE AS "maximum_nights", "availability_60"::DOUBLE AS "availability_60", "availability_365"::DOUBLE AS "availability_365", "number_of_reviews"::DOUBLE AS "number_of_reviews", "number_of_reviews_ltm"::DOUBLE AS "number_of_reviews_ltm", "number_of_reviews_l30d"::DOUBLE AS "number_of_reviews_l30d", "review_scores_rating"::DOUBLE AS "review_scores_rating", "review_scores_accuracy"::DOUBLE AS "review_scores_accuracy", "review_scores_cleanliness"::DOUBLE AS "review_scores_cleanliness", "review_scores_checkin"::DOUBLE AS "review_scores_checkin", "review_scores_communication"::DOUBLE AS "review_scores_communication", "review_scores_location"::DOUBLE AS "review_scores_location", "review_scores_value"::DOUBLE AS "review_scores_value", "calculated_host_listings_count"::DOUBLE AS "calculated_host_listings_count", "calculated_host_listings_count_entire_homes"::DOUBLE AS "calculated_host_listings_count_entire_homes", "calculated_host_listings_count_private_rooms"::DOUBLE AS "calculated_host_listings_count_private_rooms", "calculated_host_listings_count_shared_rooms"::DOUBLE AS "calculated_host_listings_count_shared_rooms", "reviews_per_month"::DOUBLE AS "reviews_per_month", "days_on_site"::DOUBLE AS "days_on_site", "days_from_first_review"::DOUBLE AS "days_from_first_review", "days_from_last_review"::DOUBLE AS "days_from_last_review" FROM wide) ON "host_response_rate", "host_acceptance_rate", "host_listings_count", "host_total_listings_count", "accommodates", "beds", "price", "minimum_nights", "maximum_nights", "availability_60", "availability_365", "number_of_reviews", "number_of_reviews_ltm", "number_of_reviews_l30d", "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication", "review_scores_location", "review_scores_value", "calculated_host_listings_count", "calculated_host_listings_count_entire_homes", "calculated_host_listings_count_private_rooms", "calculated_host_listings_count_shared_rooms", "reviews_per_month", "days_on_site", "days_from_first_review", "days_from_last_review" INTO NAME feature VALUE x) WHERE NOT isnan(x)),
long AS (SELECT * FROM long_all WHERE feature IN (SELECT feature FROM features)),
mom AS (SELECT feature, count(*) AS n, avg(x) AS mu, min(x) AS lo, max(x) AS hi FROM long GROUP BY feature),
cm AS (SELECT l.feature, avg(power(l.x - m.mu, 2)) AS m2, avg(power(l.x - m.mu, 3)) AS m3, avg(power(l.x - m.mu, 4)) AS m4
       FROM long l JOIN mom m USING (feature) GROUP BY l.feature),
stats AS (SELECT f.feature, coalesce(m.n, 0) AS n, m.mu, m.lo, m.hi, c.m2, c.m3 / power(c.m2, 1.5) AS skew,
                 c.m4 / power(c.m2, 2) - 3 AS kurt
          FROM features f LEFT JOIN mom m USING (feature) LEFT JOIN cm c USING (feature))
, pairs AS (
  SELECT a.feature AS x, b.feature AS y, count(*) AS n, var_pop(a.x) AS va, var_pop(b.x) AS vb, covar_pop(a.x, b.x) AS cab
  FROM long a JOIN long b USING (id) GROUP BY a.feature, b.feature),
matrix AS (
  SELECT f1.feature AS x, f2.feature AS y, coalesce(p.n, 0)::BIGINT AS n,
         CASE WHEN p.n >= 2 AND p.va > 0 AND p.vb > 0 THEN CASE WHEN f1.feature = f2.feature THEN 1.0 ELSE p.cab / sqrt(p.va * p.vb) END END AS r
  FROM features f1 CROSS JOIN features f2 LEFT JOIN pairs p ON p.x = f1.feature AND p.y = f2.feature)
SELECT x, y, r FROM matrix WHERE x <> y AND r IS NOT NULL AND (r <= -0.7 OR r >= 0.7)
