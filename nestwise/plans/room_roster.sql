-- Children behind each calendar cell 2026-04-06 to 2026-04-10.
WITH kids AS (
  SELECT c.id, c.site_id, c.first_name, c.last_name, c.dob,
    CAST(date_trunc('month', c.dob) + INTERVAL 24 MONTH + (day(c.dob) - 1) * INTERVAL 1 DAY AS DATE) AS t2,
    CAST(date_trunc('month', c.dob) + INTERVAL 36 MONTH + (day(c.dob) - 1) * INTERVAL 1 DAY AS DATE) AS t3,
    CASE WHEN month(c.dob) < 7 OR (month(c.dob) = 7 AND day(c.dob) = 1) THEN make_date(year(c.dob) + 4, 9, 1) END AS sch
  FROM children c WHERE c.is_active),
days AS (SELECT CAST(x AS DATE) AS date FROM range(DATE '2026-04-06', DATE '2026-04-11', INTERVAL 1 DAY) t(x)),
placed AS (
  SELECT k.*, d.date,
    CASE WHEN d.date < k.t2 THEN 'Babies' WHEN d.date < k.t3 THEN 'Toddlers'
         WHEN k.sch IS NOT NULL AND d.date >= k.sch THEN 'After School' ELSE 'Pre-School' END AS name,
    (year(d.date) - year(k.dob)) * 12 + month(d.date) - month(k.dob) AS m
  FROM kids k, days d
  WHERE EXISTS (SELECT 1 FROM child_scheduled_days s WHERE s.child_id = k.id AND s.day_of_week = isodow(d.date)))
SELECT (SELECT max(r.id) FROM rooms r WHERE r.site_id = p.site_id AND r.name = p.name) AS room_id,
  p.date, p.id AS child_id, p.first_name, p.last_name, p.dob,
  CASE WHEN m >= 12 AND m % 12 > 0 THEN CAST(m // 12 AS VARCHAR) || 'y ' || CAST(m % 12 AS VARCHAR) || 'mo'
       WHEN m >= 12 THEN CAST(m // 12 AS VARCHAR) || 'y'
       ELSE CAST(m AS VARCHAR) || 'mo' END AS age_label
FROM placed p
WHERE (SELECT max(r.id) FROM rooms r WHERE r.site_id = p.site_id AND r.name = p.name) IS NOT NULL
