-- One row per categories row and token: position, label name and digit value.
WITH t AS (
  SELECT id, unnest(generate_series(1, len(string_split(categories, ';'))))::INT AS pos,
         unnest(string_split(categories, ';')) AS tok
  FROM categories)
SELECT id, pos,
       CASE WHEN length(tok) > 2 THEN substr(tok, 1, length(tok) - 2) ELSE '' END AS label,
       CASE WHEN regexp_matches(right(tok, 1), '^[0-9]$') THEN right(tok, 1)::INT END AS value
FROM t
