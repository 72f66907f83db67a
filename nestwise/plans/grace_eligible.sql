-- Children in their grace window at 2026-04-10.
WITH t AS (
  SELECT c.id, c.site_id, c.first_name, c.last_name, c.room_id, r.name, c.dob,
    CASE r.name WHEN 'Babies' THEN 24 WHEN 'Toddlers' THEN 36 WHEN 'Pre-School' THEN 48 END AS mo,
    CASE r.name WHEN 'Babies' THEN 'Toddlers' WHEN 'Toddlers' THEN 'Pre-School' WHEN 'Pre-School' THEN 'After School' END AS nxt
  FROM children c JOIN rooms r ON r.id = c.room_id
  WHERE c.is_active AND r.name IN ('Babies', 'Toddlers', 'Pre-School')),
u AS (
  SELECT *, CAST(date_trunc('month', dob) + to_months(mo) + (day(dob) - 1) * INTERVAL 1 DAY AS DATE) AS turn_at FROM t),
v AS (
  SELECT *, CAST(date_trunc('month', turn_at) + INTERVAL 4 MONTH + (day(turn_at) - 1) * INTERVAL 1 DAY AS DATE) AS deadline FROM u)
SELECT id AS child_id, site_id, first_name, last_name, room_id, name AS room_name, deadline,
  (SELECT min(r.id) FROM rooms r WHERE r.site_id = v.site_id AND r.name = v.nxt) AS next_room_id,
  nxt AS next_room_name
FROM v WHERE turn_at <= DATE '2026-04-10' AND DATE '2026-04-10' < deadline
