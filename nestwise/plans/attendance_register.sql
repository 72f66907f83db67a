-- The register for every weekday 2026-04-06 to 2026-04-10.
WITH days AS (SELECT CAST(x AS DATE) AS date FROM range(DATE '2026-04-06', DATE '2026-04-11', INTERVAL 1 DAY) t(x))
SELECT c.id AS child_id, d.date, c.site_id, c.first_name, c.last_name, r.name AS room_name,
  strftime(a.checked_in_at AT TIME ZONE 'UTC', '%H:%M') AS time_in,
  strftime(a.checked_out_at AT TIME ZONE 'UTC', '%H:%M') AS time_out,
  CASE WHEN a.checked_out_at IS NOT NULL THEN 'out' WHEN a.checked_in_at IS NOT NULL THEN 'in' ELSE 'absent' END AS status
FROM children c CROSS JOIN days d
LEFT JOIN rooms r ON r.id = c.room_id
LEFT JOIN attendance a ON a.child_id = c.id AND a.date = d.date
WHERE c.is_active
