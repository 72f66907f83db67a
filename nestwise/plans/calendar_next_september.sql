-- Calendar where late-birthday children move on the next September, two ranges.
WITH
kids AS (
  SELECT c.id, c.site_id, c.dob FROM children c
  WHERE c.is_active AND EXISTS (SELECT 1 FROM child_scheduled_days s WHERE s.child_id = c.id)),
days AS (SELECT CAST(x AS DATE) AS date FROM range(DATE '2026-04-06', DATE '2026-09-26', INTERVAL 1 DAY) t(x)
         WHERE isodow(x) <= 5 AND (x <= DATE '2026-05-01' OR x >= DATE '2026-08-31')),
terms AS (
  SELECT id, site_id, dob,
    CAST(date_trunc('month', dob) + INTERVAL 24 MONTH + (day(dob) - 1) * INTERVAL 1 DAY AS DATE) AS t2,
    CAST(date_trunc('month', dob) + INTERVAL 36 MONTH + (day(dob) - 1) * INTERVAL 1 DAY AS DATE) AS t3,
    COALESCE(CASE WHEN month(dob) < 7 OR (month(dob) = 7 AND day(dob) = 1) THEN make_date(year(dob) + 4, 9, 1) END,
                  make_date(year(dob) + 5, 9, 1)) AS sch
  FROM kids),
placed AS (
  SELECT k.id, k.site_id, d.date,
    CASE WHEN d.date < k.t2 THEN 'Babies' WHEN d.date < k.t3 THEN 'Toddlers'
         WHEN k.sch IS NOT NULL AND d.date >= k.sch THEN 'After School' ELSE 'Pre-School' END AS name
  FROM terms k, days d
  WHERE EXISTS (SELECT 1 FROM child_scheduled_days s WHERE s.child_id = k.id AND s.day_of_week = isodow(d.date))),
roomof AS (SELECT site_id, name, max(id) AS room_id FROM rooms GROUP BY 1, 2)
SELECT r.id AS room_id, r.site_id, d.date,
  CAST((SELECT count(*) FROM placed p JOIN roomof o ON o.site_id = p.site_id AND o.name = p.name
        WHERE o.room_id = r.id AND p.date = d.date) AS BIGINT) AS expected,
  CAST(r.max_capacity - (SELECT count(*) FROM placed p JOIN roomof o ON o.site_id = p.site_id AND o.name = p.name
        WHERE o.room_id = r.id AND p.date = d.date) AS BIGINT) AS spaces
FROM rooms r, days d
