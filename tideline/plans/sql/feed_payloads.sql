-- Payloads of the three text feeds, duplicates kept.
SELECT value FROM sensor_feed
UNION ALL SELECT value FROM word_feed
UNION ALL SELECT value FROM text_lines
