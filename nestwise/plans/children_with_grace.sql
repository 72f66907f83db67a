-- Active children with their grace flag at 2026-04-10.
WITH g AS (
  SELECT c.id, c.dob, r.name,
    CASE r.name WHEN 'Babies' THEN 24 WHEN 'Toddlers' THEN 36 WHEN 'Pre-School' THEN 48 END AS mo,
    CASE r.name WHEN 'Babies' THEN 'Toddlers' WHEN 'Toddlers' THEN 'Pre-School' WHEN 'Pre-School' THEN 'After School' END AS nxt
  FROM children c JOIN rooms r ON r.id = c.room_id
  WHERE c.is_active AND r.name IN ('Babies', 'Toddlers', 'Pre-School')),
u AS (SELECT *, CAST(date_trunc('month', dob) + to_months(mo) + (day(dob) - 1) * INTERVAL 1 DAY AS DATE) AS turn_at FROM g),
v AS (SELECT *, CAST(date_trunc('month', turn_at) + INTERVAL 4 MONTH + (day(turn_at) - 1) * INTERVAL 1 DAY AS DATE) AS deadline FROM u),
grace AS (SELECT id, deadline, nxt FROM v WHERE turn_at <= DATE '2026-04-10' AND DATE '2026-04-10' < deadline)
SELECT c.id, c.site_id, c.first_name, c.last_name, r.name AS room_name,
  CASE WHEN m < 12 THEN CAST(m AS VARCHAR) || 'mo' ELSE CAST(m // 12 AS VARCHAR) || 'y' END AS age_label,
  grace.id IS NOT NULL AS in_grace, grace.deadline, grace.nxt AS next_room_name
FROM (SELECT *, (2026 - year(dob)) * 12 + 4 - month(dob) AS m FROM children WHERE is_active) c
LEFT JOIN rooms r ON r.id = c.room_id LEFT JOIN grace ON grace.id = c.id
