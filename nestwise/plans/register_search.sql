-- The 2026-04-10 register filtered by 'ri o' in either name order.
SELECT c.id AS child_id, DATE '2026-04-10' AS date, c.site_id, c.first_name, c.last_name, r.name AS room_name,
  strftime(a.checked_in_at AT TIME ZONE 'UTC', '%H:%M') AS time_in,
  strftime(a.checked_out_at AT TIME ZONE 'UTC', '%H:%M') AS time_out,
  CASE WHEN a.checked_out_at IS NOT NULL THEN 'out' WHEN a.checked_in_at IS NOT NULL THEN 'in' ELSE 'absent' END AS status
FROM children c LEFT JOIN rooms r ON r.id = c.room_id
LEFT JOIN attendance a ON a.child_id = c.id AND a.date = DATE '2026-04-10'
WHERE c.is_active AND (contains(lower(c.first_name || ' ' || c.last_name), 'ri o')
                       OR contains(lower(c.last_name || ' ' || c.first_name), 'ri o'))
