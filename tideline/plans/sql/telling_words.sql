-- The ten words of each file that score highest by number of occurrences and rarity among files.
WITH words AS (
  SELECT path, unnest(regexp_split_to_array(value, '[ \t]+')) AS word FROM text_lines),
counts AS (SELECT path, word, count(*) AS occurrences FROM words WHERE word <> '' GROUP BY ALL),
scored AS (
  SELECT *, round(occurrences * ln((SELECT count(DISTINCT path) FROM text_lines) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS rank FROM scored WHERE score > 0)
SELECT path, rank, word, occurrences, score FROM ranked WHERE rank <= 10
