-- Analysis-ready listings: recoded flags, explicit 'NA', collapsed rare levels, day counts to 2022-12-20.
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
  FROM listings)
SELECT * FROM prepared
