-- Intake room per placement request at 2026-04-10.
WITH q AS (
  SELECT p.request_id, p.site_id, p.dob, COALESCE(p.start_date, DATE '2026-04-10') AS ref
  FROM placement_requests p),
n AS (
  SELECT *, (year(ref) - year(dob)) * 12 + month(ref) - month(dob) AS m,
    CASE WHEN month(dob) < 7 OR (month(dob) = 7 AND day(dob) = 1) THEN make_date(year(dob) + 4, 9, 1) END AS sch
  FROM q),
named AS (
  SELECT request_id, site_id, dob > ref AS unborn,
    CASE WHEN dob > ref THEN NULL WHEN m < 24 THEN 'Babies' WHEN m < 36 THEN 'Toddlers'
         WHEN m < 48 THEN 'Pre-School' WHEN sch IS NOT NULL AND ref >= sch THEN 'After School'
         ELSE 'Pre-School' END AS room_name
  FROM n)
SELECT request_id, site_id, room_name,
  (SELECT min(r.id) FROM rooms r WHERE r.site_id = named.site_id AND r.name = named.room_name) AS room_id,
  unborn OR (SELECT min(r.id) FROM rooms r WHERE r.site_id = named.site_id AND r.name = named.room_name) IS NULL AS ineligible,
  CASE WHEN unborn THEN 'The child has not yet been born by the chosen start date.' END AS reason
FROM named
