-- Accounts that can be reached from each other over shared addresses.
WITH RECURSIVE uses AS (SELECT DISTINCT uid, ip FROM login_events),
links AS (SELECT DISTINCT a.uid, b.uid AS other FROM uses a JOIN uses b USING (ip)),
reached AS (
  SELECT uid, uid AS other FROM uses
  UNION
  SELECT r.uid, l.other FROM reached r JOIN links l ON r.other = l.uid)
SELECT uid, min(other) AS group_uid, count(*) AS accounts FROM reached GROUP BY uid
