-- Hard movers into each destination room, 2026-04-10 to 2028-04-10.
WITH t AS (
  SELECT c.id, c.site_id, r.name, c.dob,
    CAST(date_trunc('month', c.dob) + INTERVAL 24 MONTH + (day(c.dob) - 1) * INTERVAL 1 DAY AS DATE) AS t2,
    CAST(date_trunc('month', c.dob) + INTERVAL 36 MONTH + (day(c.dob) - 1) * INTERVAL 1 DAY AS DATE) AS t3
  FROM children c JOIN rooms r ON r.id = c.room_id WHERE c.is_active),
m AS (
  SELECT id, site_id, name,
    CASE name
      WHEN 'Babies' THEN CAST(date_trunc('month', t2) + INTERVAL 4 MONTH + (day(t2) - 1) * INTERVAL 1 DAY AS DATE)
      WHEN 'Toddlers' THEN CAST(date_trunc('month', t3) + INTERVAL 4 MONTH + (day(t3) - 1) * INTERVAL 1 DAY AS DATE)
      WHEN 'Pre-School' THEN CASE WHEN month(dob) < 7 OR (month(dob) = 7 AND day(dob) = 1)
                                  THEN make_date(year(dob) + 4, 9, 1) END
    END AS move_date
  FROM t)
SELECT d.id AS room_id, m.id AS child_id, m.move_date
FROM rooms d JOIN m ON m.site_id = d.site_id
 AND m.name = CASE d.name WHEN 'Toddlers' THEN 'Babies' WHEN 'Pre-School' THEN 'Toddlers'
                          WHEN 'After School' THEN 'Pre-School' END
WHERE m.move_date > DATE '2026-04-10' AND m.move_date <= DATE '2028-04-10'
