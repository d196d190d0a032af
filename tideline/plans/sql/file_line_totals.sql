-- Per file: lines and words.
SELECT path, count(*)::BIGINT AS lines,
       sum(len(CASE WHEN value = '' THEN ['']
                    WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                    ELSE string_split(rtrim(value, ' '), ' ') END))::BIGINT AS tokens
FROM text_lines
GROUP BY path
