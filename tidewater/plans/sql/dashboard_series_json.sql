-- Each dashboard distribution as a JSON document of x and y arrays, x ascending.
WITH first_row AS (SELECT categories AS s FROM categories WHERE id IS NOT NULL AND categories IS NOT NULL
              ORDER BY id, categories LIMIT 1),
names AS (SELECT list_transform(string_split(s, ';'), lambda t: t[1:length(t) - 2]) AS names FROM first_row),
pattern AS (SELECT '^' || array_to_string(list_transform(names, lambda n: '\Q' || n || '\E-[0-9]'), ';') || '$' AS p FROM names),
well_formed AS (SELECT c.id, c.categories FROM categories c, pattern WHERE regexp_full_match(c.categories, pattern.p)),
labelled AS (SELECT DISTINCT m.id, m.message, m.original, m.genre, w.categories
             FROM messages m JOIN well_formed w ON m.id = w.id),
label_values AS (
  SELECT l.id, l.message, l.genre, names.names[pos] AS label, right(string_split(l.categories, ';')[pos], 1)::INT AS value
  FROM labelled l, names, range(1, len(names.names) + 1) r(pos)),
dash AS (
  SELECT 'genre' AS dimension, genre AS value, count(message)::BIGINT AS n FROM labelled WHERE genre IS NOT NULL GROUP BY genre
  UNION ALL
  SELECT label, value::VARCHAR, count(message)::BIGINT FROM label_values
  WHERE label IN ('medical_help', 'water', 'food') GROUP BY label, value)
SELECT dimension, json_object('x', list(value ORDER BY value), 'y', list(n ORDER BY value))::VARCHAR AS series
FROM dash GROUP BY dimension
