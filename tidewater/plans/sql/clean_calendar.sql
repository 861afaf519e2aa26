-- Typed calendar: date, boolean availability, decimal price and weekday.
SELECT listing_id, try_strptime(date, '%Y-%m-%d')::DATE AS date,
       CASE available WHEN 't' THEN true WHEN 'f' THEN false END AS available,
       TRY_CAST(regexp_replace(trim(price), '[$,]', '', 'g') AS DECIMAL(18,2)) AS price,
       dayname(try_strptime(date, '%Y-%m-%d')::DATE) AS weekday, minimum_nights, maximum_nights
FROM calendar
