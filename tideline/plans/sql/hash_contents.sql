-- Final hash contents: per (hash, field), the non-null value with the greatest update id.
SELECT hash_name, field, arg_max(value, update_id) AS value
FROM kv_updates WHERE value IS NOT NULL
GROUP BY hash_name, field
