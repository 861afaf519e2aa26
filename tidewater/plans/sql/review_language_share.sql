-- Share of each listing's reviews per language, by which stop-word list they match most often.
WITH r AS MATERIALIZED (SELECT row_number() OVER () AS row, listing_id, lower(comments) AS text FROM reviews WHERE comments IS NOT NULL),
words AS (SELECT row, unnest(regexp_extract_all(text, '\p{L}+')) AS word FROM r),
lists AS (SELECT DISTINCT list_name, word FROM wordlists WHERE list_name IN ('stop_en', 'stop_it', 'stop_fr')),
hits AS (SELECT row, list_name, count(*) AS n FROM words JOIN lists USING (word) GROUP BY ALL),
top AS (SELECT row, CASE WHEN count(*) = 1 THEN substr(min(list_name), 6) END AS language
        FROM (SELECT *, max(n) OVER (PARTITION BY row) AS most FROM hits) WHERE n = most GROUP BY row),
counts AS (SELECT listing_id, coalesce(language, 'unknown') AS language, count(*)::BIGINT AS n FROM r LEFT JOIN top USING (row) GROUP BY ALL)
SELECT listing_id, language, n, n / sum(n) OVER (PARTITION BY listing_id) AS share FROM counts
