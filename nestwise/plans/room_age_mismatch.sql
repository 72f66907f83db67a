-- Active children stored in a room other than their age's calendar room on 2026-04-10.
WITH k AS (
  SELECT c.id, c.site_id, c.room_id, r.name AS room_name,
    CASE WHEN DATE '2026-04-10' < CAST(date_trunc('month', c.dob) + INTERVAL 24 MONTH + (day(c.dob) - 1) * INTERVAL 1 DAY AS DATE) THEN 'Babies'
         WHEN DATE '2026-04-10' < CAST(date_trunc('month', c.dob) + INTERVAL 36 MONTH + (day(c.dob) - 1) * INTERVAL 1 DAY AS DATE) THEN 'Toddlers'
         WHEN (month(c.dob) < 7 OR (month(c.dob) = 7 AND day(c.dob) = 1)) AND DATE '2026-04-10' >= make_date(year(c.dob) + 4, 9, 1) THEN 'After School'
         ELSE 'Pre-School' END AS expected_room_name
  FROM children c JOIN rooms r ON r.id = c.room_id WHERE c.is_active),
e AS (SELECT k.*, (SELECT max(x.id) FROM rooms x WHERE x.site_id = k.site_id AND x.name = k.expected_room_name) AS expected_room_id FROM k)
SELECT id AS child_id, site_id, room_id, room_name, expected_room_id, expected_room_name
FROM e WHERE expected_room_id IS NULL OR expected_room_name <> room_name
