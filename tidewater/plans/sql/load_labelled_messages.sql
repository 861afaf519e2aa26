-- The stored labelled message table: well-formed label strings expanded, repeated rows kept once.
WITH first_row AS (SELECT categories AS s FROM categories WHERE id IS NOT NULL AND categories IS NOT NULL
              ORDER BY id, categories LIMIT 1),
names AS (SELECT list_transform(string_split(s, ';'), lambda t: t[1:length(t) - 2]) AS names FROM first_row),
pattern AS (SELECT '^' || array_to_string(list_transform(names, lambda n: '\Q' || n || '\E-[0-9]'), ';') || '$' AS p FROM names),
well_formed AS (SELECT c.id, c.categories FROM categories c, pattern WHERE regexp_full_match(c.categories, pattern.p)),
labelled AS (SELECT DISTINCT m.id, m.message, m.original, m.genre, w.categories
             FROM messages m JOIN well_formed w ON m.id = w.id),
label_values AS (
  SELECT l.id, l.message, l.genre, names.names[pos] AS label, right(string_split(l.categories, ';')[pos], 1)::INT AS value
  FROM labelled l, names, range(1, len(names.names) + 1) r(pos))
SELECT id, message, original, genre,
       right(string_split(categories, ';')[1], 1)::INT AS related,
       right(string_split(categories, ';')[2], 1)::INT AS request,
       right(string_split(categories, ';')[3], 1)::INT AS offer,
       right(string_split(categories, ';')[4], 1)::INT AS aid_related,
       right(string_split(categories, ';')[5], 1)::INT AS medical_help,
       right(string_split(categories, ';')[6], 1)::INT AS medicine,
       right(string_split(categories, ';')[7], 1)::INT AS rescue,
       right(string_split(categories, ';')[8], 1)::INT AS safety,
       right(string_split(categories, ';')[9], 1)::INT AS armed_forces,
       right(string_split(categories, ';')[10], 1)::INT AS unaccompanied_child,
       right(string_split(categories, ';')[11], 1)::INT AS water,
       right(string_split(categories, ';')[12], 1)::INT AS food,
       right(string_split(categories, ';')[13], 1)::INT AS shelter,
       right(string_split(categories, ';')[14], 1)::INT AS clothing,
       right(string_split(categories, ';')[15], 1)::INT AS cash,
       right(string_split(categories, ';')[16], 1)::INT AS missing_persons,
       right(string_split(categories, ';')[17], 1)::INT AS displaced,
       right(string_split(categories, ';')[18], 1)::INT AS fatalities,
       right(string_split(categories, ';')[19], 1)::INT AS other_aid,
       right(string_split(categories, ';')[20], 1)::INT AS infrastructure,
       right(string_split(categories, ';')[21], 1)::INT AS transport,
       right(string_split(categories, ';')[22], 1)::INT AS buildings,
       right(string_split(categories, ';')[23], 1)::INT AS power,
       right(string_split(categories, ';')[24], 1)::INT AS equipment,
       right(string_split(categories, ';')[25], 1)::INT AS clinics,
       right(string_split(categories, ';')[26], 1)::INT AS markets,
       right(string_split(categories, ';')[27], 1)::INT AS aid_sites,
       right(string_split(categories, ';')[28], 1)::INT AS other_infrastructure,
       right(string_split(categories, ';')[29], 1)::INT AS weather,
       right(string_split(categories, ';')[30], 1)::INT AS flooding,
       right(string_split(categories, ';')[31], 1)::INT AS wind_storm,
       right(string_split(categories, ';')[32], 1)::INT AS wildfire,
       right(string_split(categories, ';')[33], 1)::INT AS quake,
       right(string_split(categories, ';')[34], 1)::INT AS cold_wave,
       right(string_split(categories, ';')[35], 1)::INT AS other_weather,
       right(string_split(categories, ';')[36], 1)::INT AS first_hand
FROM labelled
