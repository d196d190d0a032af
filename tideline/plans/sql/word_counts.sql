-- Occurrences of every word: split at single spaces, trailing empty pieces dropped.
WITH tok AS (
  SELECT CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines)
SELECT word, count(*)::BIGINT AS counts
FROM (SELECT unnest(toks) AS word FROM tok)
GROUP BY word
