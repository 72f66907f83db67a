-- Scheduled, attended and unscheduled days per active child, 2025-10-13 to 2026-04-10.
WITH days AS (SELECT CAST(x AS DATE) AS date FROM range(DATE '2025-10-13', DATE '2026-04-11', INTERVAL 1 DAY) t(x)),
kids AS (
  SELECT c.id, c.site_id, greatest(DATE '2025-10-13', c.dob, COALESCE(c.start_date, DATE '2025-10-13')) AS first
  FROM children c WHERE c.is_active AND EXISTS (SELECT 1 FROM child_scheduled_days s WHERE s.child_id = c.id)),
sched AS (
  SELECT k.id, count(d.date) AS scheduled FROM kids k LEFT JOIN days d ON d.date >= k.first
    AND EXISTS (SELECT 1 FROM child_scheduled_days s WHERE s.child_id = k.id AND s.day_of_week = isodow(d.date))
  GROUP BY k.id),
visits AS (
  SELECT k.id,
    count(*) FILTER (WHERE a.date >= k.first AND EXISTS (SELECT 1 FROM child_scheduled_days s
                     WHERE s.child_id = k.id AND s.day_of_week = isodow(a.date))) AS attended,
    count(*) FILTER (WHERE NOT (a.date >= k.first AND EXISTS (SELECT 1 FROM child_scheduled_days s
                     WHERE s.child_id = k.id AND s.day_of_week = isodow(a.date)))) AS unscheduled
  FROM kids k JOIN attendance a ON a.child_id = k.id
  WHERE a.checked_in_at IS NOT NULL AND a.date BETWEEN DATE '2025-10-13' AND DATE '2026-04-10'
  GROUP BY k.id)
SELECT k.id AS child_id, k.site_id, CAST(s.scheduled AS BIGINT) AS scheduled,
  CAST(COALESCE(v.attended, 0) AS BIGINT) AS attended, CAST(COALESCE(v.unscheduled, 0) AS BIGINT) AS unscheduled,
  CASE WHEN s.scheduled > 0 THEN COALESCE(v.attended, 0) / s.scheduled END AS rate
FROM kids k JOIN sched s ON s.id = k.id LEFT JOIN visits v ON v.id = k.id
