-- Cleaned review comments.
WITH stops AS (SELECT list(DISTINCT word) AS w FROM wordlists WHERE list_name IN ('stop_en', 'stop_it', 'stop_fr')),
c1 AS (SELECT id, listing_id, replace(lower(regexp_replace(comments, '\p{Nd}', '', 'g')), chr(13) || chr(10), '') AS t
       FROM reviews WHERE comments IS NOT NULL),
c2 AS (SELECT id, listing_id,
              array_to_string(list_filter(regexp_split_to_array(t, '\s+'), lambda w: w <> '' AND NOT list_contains(stops.w, w)), ' ') AS t
       FROM c1, stops),
cleaned AS (SELECT id, listing_id, regexp_replace(regexp_replace(t, '[^\p{L}\p{N}_\s]', ' ', 'g'), '\s+', ' ', 'g') AS clean FROM c2),
words AS (SELECT unnest(regexp_extract_all(lower(clean), '[\p{L}\p{N}_]{2,}')) AS word FROM cleaned),
counts AS (SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word)
SELECT * FROM cleaned
