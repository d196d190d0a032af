-- Running LOGIN count per platform as a retract changelog.
WITH l AS (SELECT DISTINCT ON (login_id) * FROM login_events),
n AS (
  SELECT login_id, platform, row_number() OVER (PARTITION BY platform ORDER BY received_at, login_id) AS c
  FROM l WHERE status = 'LOGIN')
SELECT login_id, true AS is_add, platform, c::BIGINT AS counts FROM n
UNION ALL
SELECT login_id, false AS is_add, platform, (c - 1)::BIGINT AS counts FROM n WHERE c > 1
