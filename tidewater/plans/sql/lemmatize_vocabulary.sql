-- Noun lemma of each distinct non-stop word of the message text.
WITH stop_en AS (SELECT list(word) AS w FROM wordlists WHERE list_name = 'stop_en'),
exc AS (SELECT word, base FROM wordlists WHERE list_name = 'noun_exception' AND base IS NOT NULL),
dict AS (SELECT word AS cand FROM wordlists WHERE list_name = 'noun' UNION SELECT base FROM exc),
docs AS (SELECT row_number() OVER () AS doc, id,
                 list_filter(regexp_extract_all(lower(coalesce(message, '')), '[a-z0-9]+'),
                             lambda x: NOT list_contains(stop_en.w, x)) AS words
          FROM messages, stop_en),
vocab AS (SELECT DISTINCT unnest(words) AS word FROM docs),
cands AS (
  SELECT word, word AS cand FROM vocab
  UNION ALL SELECT v.word, e.base FROM vocab v JOIN exc e ON v.word = e.word
  UNION ALL SELECT word, unnest([
      CASE WHEN suffix(word, 's') THEN word[1:length(word) - 1] END,
      CASE WHEN suffix(word, 'ses') THEN word[1:length(word) - 3] || 's' END,
      CASE WHEN suffix(word, 'xes') THEN word[1:length(word) - 3] || 'x' END,
      CASE WHEN suffix(word, 'zes') THEN word[1:length(word) - 3] || 'z' END,
      CASE WHEN suffix(word, 'ches') THEN word[1:length(word) - 4] || 'ch' END,
      CASE WHEN suffix(word, 'shes') THEN word[1:length(word) - 4] || 'sh' END,
      CASE WHEN suffix(word, 'men') THEN word[1:length(word) - 3] || 'man' END,
      CASE WHEN suffix(word, 'ies') THEN word[1:length(word) - 3] || 'y' END]) FROM vocab),
best AS (SELECT c.word, arg_min(c.cand, {'l': length(c.cand), 'c': c.cand}) AS lemma
         FROM cands c JOIN dict d ON c.cand = d.cand GROUP BY c.word),
lemmas AS (SELECT v.word, coalesce(b.lemma, v.word) AS lemma FROM vocab v LEFT JOIN best b USING (word))
SELECT word, lemma FROM lemmas
