-- Missing-value profile of the calendar, reviews and area tables, as read.
WITH p AS (
  SELECT 'calendar' AS "table", 'listing_id' AS "column", count(*) AS rows, count(*) FILTER (WHERE "listing_id" IS NULL) AS n_missing FROM calendar
  UNION ALL
  SELECT 'calendar' AS "table", 'date' AS "column", count(*) AS rows, count(*) FILTER (WHERE ("date" IS NULL OR "date" = '')) AS n_missing FROM calendar
  UNION ALL
  SELECT 'calendar' AS "table", 'available' AS "column", count(*) AS rows, count(*) FILTER (WHERE ("available" IS NULL OR "available" = '')) AS n_missing FROM calendar
  UNION ALL
  SELECT 'calendar' AS "table", 'price' AS "column", count(*) AS rows, count(*) FILTER (WHERE ("price" IS NULL OR "price" = '')) AS n_missing FROM calendar
  UNION ALL
  SELECT 'calendar' AS "table", 'adjusted_price' AS "column", count(*) AS rows, count(*) FILTER (WHERE ("adjusted_price" IS NULL OR "adjusted_price" = '')) AS n_missing FROM calendar
  UNION ALL
  SELECT 'calendar' AS "table", 'minimum_nights' AS "column", count(*) AS rows, count(*) FILTER (WHERE "minimum_nights" IS NULL) AS n_missing FROM calendar
  UNION ALL
  SELECT 'calendar' AS "table", 'maximum_nights' AS "column", count(*) AS rows, count(*) FILTER (WHERE "maximum_nights" IS NULL) AS n_missing FROM calendar
  UNION ALL
  SELECT 'reviews' AS "table", 'listing_id' AS "column", count(*) AS rows, count(*) FILTER (WHERE "listing_id" IS NULL) AS n_missing FROM reviews
  UNION ALL
  SELECT 'reviews' AS "table", 'id' AS "column", count(*) AS rows, count(*) FILTER (WHERE "id" IS NULL) AS n_missing FROM reviews
  UNION ALL
  SELECT 'reviews' AS "table", 'date' AS "column", count(*) AS rows, count(*) FILTER (WHERE ("date" IS NULL OR "date" = '')) AS n_missing FROM reviews
  UNION ALL
  SELECT 'reviews' AS "table", 'reviewer_id' AS "column", count(*) AS rows, count(*) FILTER (WHERE "reviewer_id" IS NULL) AS n_missing FROM reviews
  UNION ALL
  SELECT 'reviews' AS "table", 'reviewer_name' AS "column", count(*) AS rows, count(*) FILTER (WHERE ("reviewer_name" IS NULL OR "reviewer_name" = '')) AS n_missing FROM reviews
  UNION ALL
  SELECT 'reviews' AS "table", 'comments' AS "column", count(*) AS rows, count(*) FILTER (WHERE ("comments" IS NULL OR "comments" = '')) AS n_missing FROM reviews
  UNION ALL
  SELECT 'neighbourhoods' AS "table", 'neighbourhood_group' AS "column", count(*) AS rows, count(*) FILTER (WHERE ("neighbourhood_group" IS NULL OR "neighbourhood_group" = '')) AS n_missing FROM neighbourhoods
  UNION ALL
  SELECT 'neighbourhoods' AS "table", 'neighbourhood' AS "column", count(*) AS rows, count(*) FILTER (WHERE ("neighbourhood" IS NULL OR "neighbourhood" = '')) AS n_missing FROM neighbourhoods
)
SELECT "table", "column", rows::BIGINT AS rows, (rows - n_missing)::BIGINT AS n_present, n_missing::BIGINT AS n_missing,
       round_even(100.0 * n_missing / rows, 2) AS pct_missing
FROM p
