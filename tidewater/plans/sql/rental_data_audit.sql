-- Rows checked and failed for each check of the rental tables against each other.
WITH c AS (SELECT c.*, l.id AS known, l.calendar_last_scraped AS scraped FROM calendar c LEFT JOIN listings l ON l.id = c.listing_id),
pairs AS (SELECT count(DISTINCT (available, coalesce(price, 'none'))) > 1 AS differs FROM calendar GROUP BY listing_id, date),
l AS (SELECT l.*, (SELECT count(DISTINCT r.id) FROM reviews r WHERE r.listing_id = l.id) AS n FROM listings l)
SELECT 'calendar_unknown_listing' AS check, count(*) AS n_checked, count(*) FILTER (known IS NULL) AS n_failed FROM c
UNION ALL SELECT 'calendar_repeated', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM calendar)) FROM calendar
UNION ALL SELECT 'calendar_stale', count(*), count(*) FILTER (date < scraped) FROM c
UNION ALL SELECT 'calendar_conflict', count(*), count(*) FILTER (differs) FROM pairs
UNION ALL SELECT 'reviews_unknown_listing', count(*), count(*) FILTER (listing_id NOT IN (SELECT id FROM listings)) FROM reviews
UNION ALL SELECT 'reviews_repeated', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)) FROM reviews
UNION ALL SELECT 'listing_without_calendar', count(*), count(*) FILTER (id NOT IN (SELECT listing_id FROM calendar)) FROM listings
UNION ALL SELECT 'listing_review_count', count(*), count(*) FILTER (number_of_reviews IS DISTINCT FROM n) FROM l
UNION ALL SELECT 'listing_unknown_area', count(*), count(*) FILTER (neighbourhood_cleansed NOT IN (SELECT neighbourhood FROM neighbourhoods)) FROM listings
