-- Ten most common raw and cleansed area names, with shares of the top-ten total.
WITH long AS (
  SELECT 'neighbourhood' AS "column", neighbourhood AS value FROM listings
  UNION ALL SELECT 'neighbourhood_cleansed', neighbourhood_cleansed FROM listings),
c AS (SELECT "column", value, count(*)::BIGINT AS n FROM long WHERE value IS NOT NULL AND value <> '' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value ASC)::INT AS rank FROM c)
SELECT "column", rank, value, n, round_even(100.0 * n / sum(n) OVER (PARTITION BY "column"), 2) AS share
FROM r WHERE rank <= 10
