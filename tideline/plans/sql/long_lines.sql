-- Lines longer than 5 UTF-16 code units.
SELECT line_id, value
FROM text_lines
WHERE length(value) + len(regexp_extract_all(value, '[\x{10000}-\x{10FFFF}]')) > 5
