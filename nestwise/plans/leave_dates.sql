-- Leave date of each active child stored in a room.
WITH t AS (
  SELECT c.id, c.room_id, r.name, c.dob,
    CAST(date_trunc('month', c.dob) + INTERVAL 24 MONTH + (day(c.dob) - 1) * INTERVAL 1 DAY AS DATE) AS t2,
    CAST(date_trunc('month', c.dob) + INTERVAL 36 MONTH + (day(c.dob) - 1) * INTERVAL 1 DAY AS DATE) AS t3
  FROM children c JOIN rooms r ON r.id = c.room_id WHERE c.is_active)
SELECT id AS child_id, room_id, name AS room_name,
  CASE name
    WHEN 'Babies' THEN CAST(date_trunc('month', t2) + INTERVAL 4 MONTH + (day(t2) - 1) * INTERVAL 1 DAY AS DATE)
    WHEN 'Toddlers' THEN CAST(date_trunc('month', t3) + INTERVAL 4 MONTH + (day(t3) - 1) * INTERVAL 1 DAY AS DATE)
    WHEN 'Pre-School' THEN CASE WHEN month(dob) < 7 OR (month(dob) = 7 AND day(dob) = 1)
                                THEN make_date(year(dob) + 4, 9, 1) END
  END AS leave_date
FROM t
