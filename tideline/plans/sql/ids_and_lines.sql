-- Login ids as text merged with text lines.
SELECT CAST(login_id AS VARCHAR) AS value FROM login_events
UNION ALL SELECT value FROM text_lines
