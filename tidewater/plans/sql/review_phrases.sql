-- The 200 pairs of successive review words that occur most beyond chance.
WITH stops AS (SELECT list(DISTINCT word) AS w FROM wordlists WHERE list_name IN ('stop_en', 'stop_it', 'stop_fr')),
c1 AS (SELECT id, listing_id, replace(lower(regexp_replace(comments, '\p{Nd}', '', 'g')), chr(13) || chr(10), '') AS t
       FROM (SELECT DISTINCT ON (id) * FROM reviews) WHERE comments IS NOT NULL),
c2 AS (SELECT id, listing_id,
              array_to_string(list_filter(regexp_split_to_array(t, '\s+'), lambda w: w <> '' AND NOT list_contains(stops.w, w)), ' ') AS t
       FROM c1, stops),
cleaned AS (SELECT id, listing_id, regexp_replace(regexp_replace(t, '[^\p{L}\p{N}_\s]', ' ', 'g'), '\s+', ' ', 'g') AS clean FROM c2),
texts AS (SELECT regexp_extract_all(lower(clean), '[\p{L}\p{N}_]{2,}') AS w FROM cleaned),
pairs AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM texts WHERE len(w) > 1),
counts AS (SELECT p[1] AS x, p[2] AS y, count(*)::DOUBLE AS n FROM pairs GROUP BY ALL),
t AS (SELECT x, y, n, sum(n) OVER (PARTITION BY x) AS a, sum(n) OVER (PARTITION BY y) AS b, sum(n) OVER () AS total FROM counts),
cells AS (SELECT x, y, n, unnest([{'o': n, 'e': a * b / total}, {'o': a - n, 'e': a * (total - b) / total},
                                  {'o': b - n, 'e': (total - a) * b / total}, {'o': total - a - b + n, 'e': (total - a) * (total - b) / total}]) AS c
          FROM t WHERE n * total > a * b),
scored AS (SELECT x || ' ' || y AS phrase, n::BIGINT AS n, round_even(2 * sum(CASE WHEN c.o > 0 THEN c.o * ln(c.o / c.e) ELSE 0 END), 6) AS score
           FROM cells GROUP BY x, y, n)
SELECT row_number() OVER (ORDER BY score DESC, phrase)::INT AS rank, phrase, n, score FROM scored QUALIFY rank <= 200
