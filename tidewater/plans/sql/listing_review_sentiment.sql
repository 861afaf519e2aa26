-- Mean review sentiment and positive share per listing.
WITH stops AS (SELECT list(DISTINCT word) AS w FROM wordlists WHERE list_name IN ('stop_en', 'stop_it', 'stop_fr')),
c1 AS (SELECT id, listing_id, replace(lower(regexp_replace(comments, '\p{Nd}', '', 'g')), chr(13) || chr(10), '') AS t
       FROM reviews WHERE comments IS NOT NULL),
c2 AS (SELECT id, listing_id,
              array_to_string(list_filter(regexp_split_to_array(t, '\s+'), lambda w: w <> '' AND NOT list_contains(stops.w, w)), ' ') AS t
       FROM c1, stops),
cleaned AS (SELECT id, listing_id, regexp_replace(regexp_replace(t, '[^\p{L}\p{N}_\s]', ' ', 'g'), '\s+', ' ', 'g') AS clean FROM c2),
words AS (SELECT unnest(regexp_extract_all(lower(clean), '[\p{L}\p{N}_]{2,}')) AS word FROM cleaned),
counts AS (SELECT word, count(*)::BIGINT AS n FROM words GROUP BY word),
docs AS (SELECT row_number() OVER () AS doc, id, listing_id, list_filter(string_split(clean, ' '), lambda x: x <> '') AS toks FROM cleaned),
toks AS (SELECT doc, unnest(generate_series(1, len(toks))) AS pos, unnest(toks) AS tok FROM docs),
flags AS (SELECT word, bool_or(list_name = 'booster') AS boost, bool_or(list_name = 'negator') AS neg
          FROM wordlists WHERE list_name IN ('booster', 'negator') GROUP BY word),
t1 AS (SELECT t.doc, t.pos, t.tok,
              CASE WHEN length(t.tok) >= 2 THEN coalesce(l.valence, 0.0) ELSE 0.0 END AS v0,
              coalesce(f.boost, false) AS boost, coalesce(f.neg, false) AS neg
       FROM toks t LEFT JOIN lexicon l ON l.token = t.tok LEFT JOIN flags f ON f.word = t.tok),
t2 AS (SELECT *, coalesce(lag(boost, 1) OVER w, false) AS b1, coalesce(lag(neg, 1) OVER w, false) AS n1,
                 coalesce(lag(boost, 2) OVER w, false) AS b2, coalesce(lag(neg, 2) OVER w, false) AS n2,
                 coalesce(lag(boost, 3) OVER w, false) AS b3, coalesce(lag(neg, 3) OVER w, false) AS n3,
                 min(CASE WHEN tok = 'but' THEN pos END) OVER (PARTITION BY doc) AS but_pos
       FROM t1 WINDOW w AS (PARTITION BY doc ORDER BY pos)),
s1 AS (SELECT *, CASE WHEN b1 THEN v0 + sign(v0) * 0.293 ELSE v0 END AS va FROM t2),
s2 AS (SELECT *, CASE WHEN n1 THEN va * -0.74 ELSE va END AS vb FROM s1),
s3 AS (SELECT *, CASE WHEN b2 THEN vb + sign(vb) * (0.293 * 0.95) ELSE vb END AS vc FROM s2),
s4 AS (SELECT *, CASE WHEN n2 THEN vc * -0.74 ELSE vc END AS vd FROM s3),
s5 AS (SELECT *, CASE WHEN b3 THEN vd + sign(vd) * (0.293 * 0.9) ELSE vd END AS ve FROM s4),
s6 AS (SELECT *, CASE WHEN n3 THEN ve * -0.74 ELSE ve END AS vf FROM s5),
s7 AS (SELECT doc, tok, (CASE WHEN v0 <> 0 THEN vf ELSE 0.0 END)
              * CASE WHEN but_pos IS NULL THEN 1.0 WHEN pos < but_pos THEN 0.5 WHEN pos > but_pos THEN 1.5 ELSE 1.0 END AS v
       FROM s6),
per AS (SELECT doc, coalesce(sum(v), 0) AS s, coalesce(sum(v + 1) FILTER (WHERE v > 0), 0) AS p,
               coalesce(sum(1 - v) FILTER (WHERE v < 0), 0) AS m, count(*) FILTER (WHERE v = 0) AS z FROM s7 GROUP BY doc),
scores AS (
  SELECT d.id, d.listing_id,
         CASE WHEN coalesce(p + m + z, 0) > 0 THEN round_even(m / (p + m + z), 3) ELSE 0.0 END AS neg,
         CASE WHEN coalesce(p + m + z, 0) > 0 THEN round_even(z / (p + m + z), 3) ELSE 0.0 END AS neu,
         CASE WHEN coalesce(p + m + z, 0) > 0 THEN round_even(p / (p + m + z), 3) ELSE 0.0 END AS pos,
         round_even(coalesce(s, 0) / sqrt(coalesce(s, 0) * coalesce(s, 0) + 15), 4) AS compound
  FROM docs d LEFT JOIN per USING (doc))
SELECT listing_id, count(*)::BIGINT AS n_reviews, avg(compound) AS mean_compound,
       avg(CASE WHEN compound > 0.05 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM scores GROUP BY listing_id
