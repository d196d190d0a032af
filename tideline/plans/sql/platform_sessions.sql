-- Sessions, seconds online and greatest number of users online at once, per platform.
WITH used AS (
  SELECT DISTINCT ON (login_id) login_id, platform, uid, status, CAST(event_time AS HUGEINT)::BIGINT AS moment
  FROM login_events
  WHERE status IN ('LOGIN', 'LOGOUT') AND regexp_full_match(event_time, '[0-9]+')
    AND TRY_CAST(event_time AS HUGEINT) <= 2147483647),
told AS (SELECT *, lag(status) OVER w AS prior, FROM used WINDOW w AS (PARTITION BY platform, uid ORDER BY moment, login_id)),
steps AS (SELECT * FROM told WHERE (status = 'LOGIN') <> coalesce(prior = 'LOGIN', false)),
sessions AS (
  SELECT platform, status, moment AS begins, lead(moment) OVER (PARTITION BY platform, uid ORDER BY moment, login_id) AS ends
  FROM steps),
open AS (SELECT platform, begins, ends FROM sessions WHERE status = 'LOGIN'),
seconds AS (SELECT DISTINCT platform, begins AS moment FROM open),
online AS (
  SELECT s.platform, s.moment, count(*) AS users
  FROM seconds s JOIN open o ON s.platform IS NOT DISTINCT FROM o.platform AND o.begins <= s.moment AND (o.ends IS NULL OR s.moment < o.ends)
  GROUP BY ALL),
peaks AS (SELECT DISTINCT ON (platform) * FROM online ORDER BY platform, users DESC, moment)
SELECT o.platform, count(*) AS sessions, coalesce(sum(ends - begins), 0)::BIGINT AS online_seconds,
       coalesce(any_value(p.users), 0) AS peak_users, to_timestamp(any_value(p.moment)) AS peak_at
FROM open o LEFT JOIN peaks p ON o.platform IS NOT DISTINCT FROM p.platform GROUP BY o.platform
