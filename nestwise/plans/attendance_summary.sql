-- Register counts per site and date, 2026-04-06 to 2026-04-10.
WITH days AS (SELECT CAST(x AS DATE) AS date FROM range(DATE '2026-04-06', DATE '2026-04-11', INTERVAL 1 DAY) t(x)),
reg AS (
  SELECT c.site_id, d.date,
    CASE WHEN a.checked_out_at IS NOT NULL THEN 'out' WHEN a.checked_in_at IS NOT NULL THEN 'in' ELSE 'absent' END AS status
  FROM children c CROSS JOIN days d
  LEFT JOIN attendance a ON a.child_id = c.id AND a.date = d.date
  WHERE c.is_active)
SELECT site_id, date, count(*) AS total, count(*) FILTER (WHERE status = 'in') AS in_count,
  count(*) FILTER (WHERE status = 'out') AS out_count, count(*) FILTER (WHERE status = 'absent') AS absent_count
FROM reg GROUP BY site_id, date
