-- Each qualitative feature encoded as the rank of its value's mean price.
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
levels AS (
  SELECT 'host_response_time' AS feature, "host_response_time" AS value, avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS mean FROM prepared WHERE "host_response_time" IS NOT NULL GROUP BY "host_response_time"
  UNION ALL
  SELECT 'host_type' AS feature, "host_type" AS value, avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS mean FROM prepared WHERE "host_type" IS NOT NULL GROUP BY "host_type"
  UNION ALL
  SELECT 'host_identity' AS feature, "host_identity" AS value, avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS mean FROM prepared WHERE "host_identity" IS NOT NULL GROUP BY "host_identity"
  UNION ALL
  SELECT 'host_profile_pic' AS feature, "host_profile_pic" AS value, avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS mean FROM prepared WHERE "host_profile_pic" IS NOT NULL GROUP BY "host_profile_pic"
  UNION ALL
  SELECT 'bathrooms_text_clean' AS feature, "bathrooms_text_clean" AS value, avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS mean FROM prepared WHERE "bathrooms_text_clean" IS NOT NULL GROUP BY "bathrooms_text_clean"
  UNION ALL
  SELECT 'room_type' AS feature, "room_type" AS value, avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS mean FROM prepared WHERE "room_type" IS NOT NULL GROUP BY "room_type"
  UNION ALL
  SELECT 'property_type' AS feature, "property_type" AS value, avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS mean FROM prepared WHERE "property_type" IS NOT NULL GROUP BY "property_type"
  UNION ALL
  SELECT 'instant_bookable_' AS feature, "instant_bookable_" AS value, avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS mean FROM prepared WHERE "instant_bookable_" IS NOT NULL GROUP BY "instant_bookable_"
  UNION ALL
  SELECT 'has_availability_' AS feature, "has_availability_" AS value, avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS mean FROM prepared WHERE "has_availability_" IS NOT NULL GROUP BY "has_availability_"
  UNION ALL
  SELECT 'neighbourhood' AS feature, "neighbourhood" AS value, avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS mean FROM prepared WHERE "neighbourhood" IS NOT NULL GROUP BY "neighbourhood"
  UNION ALL
  SELECT 'host_neighbourhood' AS feature, "host_neighbourhood" AS value, avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS mean FROM prepared WHERE "host_neighbourhood" IS NOT NULL GROUP BY "host_neighbourhood"
  UNION ALL
  SELECT 'host_verifications' AS feature, "host_verifications" AS value, avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS mean FROM prepared WHERE "host_verifications" IS NOT NULL GROUP BY "host_verifications"),
ranked AS (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY mean ASC NULLS LAST, value ASC)::INT AS level_rank FROM levels)
SELECT p.id, r0.level_rank AS "host_response_time_E", r1.level_rank AS "host_type_E", r2.level_rank AS "host_identity_E", r3.level_rank AS "host_profile_pic_E", r4.level_rank AS "bathrooms_text_clean_E", r5.level_rank AS "room_type_E", r6.level_rank AS "property_type_E", r7.level_rank AS "instant_bookable__E", r8.level_rank AS "has_availability__E", r9.level_rank AS "neighbourhood_E", r10.level_rank AS "host_neighbourhood_E", r11.level_rank AS "host_verifications_E"
FROM prepared p
LEFT JOIN ranked r0 ON r0.feature = 'host_response_time' AND r0.value = p."host_response_time"
LEFT JOIN ranked r1 ON r1.feature = 'host_type' AND r1.value = p."host_type"
LEFT JOIN ranked r2 ON r2.feature = 'host_identity' AND r2.value = p."host_identity"
LEFT JOIN ranked r3 ON r3.feature = 'host_profile_pic' AND r3.value = p."host_profile_pic"
LEFT JOIN ranked r4 ON r4.feature = 'bathrooms_text_clean' AND r4.value = p."bathrooms_text_clean"
LEFT JOIN ranked r5 ON r5.feature = 'room_type' AND r5.value = p."room_type"
LEFT JOIN ranked r6 ON r6.feature = 'property_type' AND r6.value = p."property_type"
LEFT JOIN ranked r7 ON r7.feature = 'instant_bookable_' AND r7.value = p."instant_bookable_"
LEFT JOIN ranked r8 ON r8.feature = 'has_availability_' AND r8.value = p."has_availability_"
LEFT JOIN ranked r9 ON r9.feature = 'neighbourhood' AND r9.value = p."neighbourhood"
LEFT JOIN ranked r10 ON r10.feature = 'host_neighbourhood' AND r10.value = p."host_neighbourhood"
LEFT JOIN ranked r11 ON r11.feature = 'host_verifications' AND r11.value = p."host_verifications"
