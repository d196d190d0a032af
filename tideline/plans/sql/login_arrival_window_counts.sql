-- LOGIN counts per platform and 2 s window of the arrival clock.
WITH l AS (SELECT DISTINCT ON (login_id) * FROM login_events),
w AS (SELECT platform, status, epoch_us(received_at) AS us FROM l)
SELECT true AS is_add, platform,
       timezone('UTC', make_timestamp(us - (((us % 2000000) + 2000000) % 2000000))) AS window_start,
       timezone('UTC', make_timestamp(us - (((us % 2000000) + 2000000) % 2000000) + 2000000)) AS window_end,
       count(*)::BIGINT AS counts
FROM w WHERE status = 'LOGIN'
GROUP BY ALL
