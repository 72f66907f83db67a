-- Capacity at the start date per placement, 2026-04-10, naive form.
WITH
terms AS (
  SELECT c.id, c.site_id, c.first_name, c.last_name, c.dob, c.room_id,
         r.name AS room_name, r.max_capacity,
         CAST(date_trunc('month', c.dob) + INTERVAL 24 MONTH + (day(c.dob) - 1) * INTERVAL 1 DAY AS DATE) AS t2,
         CAST(date_trunc('month', c.dob) + INTERVAL 36 MONTH + (day(c.dob) - 1) * INTERVAL 1 DAY AS DATE) AS t3,
         CAST(date_trunc('month', c.dob) + INTERVAL 48 MONTH + (day(c.dob) - 1) * INTERVAL 1 DAY AS DATE) AS t4,
         CASE WHEN month(c.dob) < 7 OR (month(c.dob) = 7 AND day(c.dob) = 1)
              THEN make_date(year(c.dob) + 4, 9, 1) END AS sch
  FROM children c JOIN rooms r ON r.id = c.room_id
  WHERE c.is_active),
occ AS (
  SELECT *,
    CAST(date_trunc('month', t2) + INTERVAL 4 MONTH + (day(t2) - 1) * INTERVAL 1 DAY AS DATE) AS h2,
    CAST(date_trunc('month', t3) + INTERVAL 4 MONTH + (day(t3) - 1) * INTERVAL 1 DAY AS DATE) AS h3,
    CAST(date_trunc('month', t4) + INTERVAL 4 MONTH + (day(t4) - 1) * INTERVAL 1 DAY AS DATE) AS h4
  FROM terms),
occ2 AS (
  SELECT *,
    CASE room_name WHEN 'Babies' THEN h2 WHEN 'Toddlers' THEN h3 WHEN 'Pre-School' THEN sch END AS leave_date,
    CASE room_name WHEN 'Toddlers' THEN h3 WHEN 'Pre-School' THEN h4 END AS proj_date
  FROM occ),
movers AS (
  SELECT d.id AS room_id, o.id AS child_id, o.leave_date AS move_date
  FROM rooms d JOIN occ2 o ON o.site_id = d.site_id
   AND o.room_name = CASE d.name WHEN 'Toddlers' THEN 'Babies' WHEN 'Pre-School' THEN 'Toddlers'
                                 WHEN 'After School' THEN 'Pre-School' END
  WHERE o.leave_date > DATE '2026-04-10' AND o.leave_date <= DATE '2028-04-10'),
req AS (
  SELECT p.*, COALESCE(p.start_date, DATE '2026-04-10') AS ref,
    (year(COALESCE(p.start_date, DATE '2026-04-10')) - year(p.dob)) * 12
      + month(COALESCE(p.start_date, DATE '2026-04-10')) - month(p.dob) AS m,
    CASE WHEN month(p.dob) < 7 OR (month(p.dob) = 7 AND day(p.dob) = 1)
         THEN make_date(year(p.dob) + 4, 9, 1) END AS sch
  FROM placement_requests p),
named AS (
  SELECT *, CASE WHEN dob > ref THEN NULL WHEN m < 24 THEN 'Babies' WHEN m < 36 THEN 'Toddlers'
                 WHEN m < 48 THEN 'Pre-School' WHEN sch IS NOT NULL AND ref >= sch THEN 'After School'
                 ELSE 'Pre-School' END AS room_name
  FROM req),
placed AS (
  SELECT n.*, (SELECT min(r.id) FROM rooms r WHERE r.site_id = n.site_id AND r.name = n.room_name) AS room_id
  FROM named n),
cap AS (
  SELECT p.*, r.max_capacity,
    (SELECT count(*) FROM occ2 o WHERE o.room_id = p.room_id AND o.id IS DISTINCT FROM p.child_id) + 1 AS after,
    CASE WHEN p.start_date IS NULL THEN 0 ELSE
      (SELECT count(*) FROM occ2 o WHERE o.room_id = p.room_id AND o.leave_date <= p.start_date) END AS leavers,
    (SELECT min(o.leave_date) FROM occ2 o WHERE o.room_id = p.room_id AND o.leave_date > p.ref) AS nxt
  FROM placed p JOIN rooms r ON r.id = p.room_id)
SELECT request_id, room_id, CAST(after AS BIGINT) AS after, CAST(leavers AS BIGINT) AS leavers,
  CAST(after - leavers AS BIGINT) AS effective, after - leavers > max_capacity AS blocked
FROM cap
