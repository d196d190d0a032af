-- Final 'word_counts' hash: each word with its total as text.
WITH tok AS (
  SELECT CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines)
SELECT word AS field, count(*)::VARCHAR AS value
FROM (SELECT unnest(toks) AS word FROM tok)
GROUP BY word
