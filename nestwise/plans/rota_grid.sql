-- Names per shift for every room and weekday 2026-04-06 to 2026-04-24.
WITH days AS (SELECT CAST(x AS DATE) AS date FROM range(DATE '2026-04-06', DATE '2026-04-25', INTERVAL 1 DAY) t(x)
              WHERE isodow(x) <= 5),
e AS (SELECT e.room_id, e.date, e.shift, e.id, s.first_name, s.last_name
      FROM rota_entries e JOIN staff s ON s.id = e.staff_id)
SELECT r.id AS room_id, d.date,
  COALESCE((SELECT list(first_name || ' ' || last_name ORDER BY last_name, first_name, id) FROM e
            WHERE e.room_id = r.id AND e.date = d.date AND e.shift = 'morning'), []::VARCHAR[]) AS morning,
  COALESCE((SELECT list(first_name || ' ' || last_name ORDER BY last_name, first_name, id) FROM e
            WHERE e.room_id = r.id AND e.date = d.date AND e.shift = 'afternoon'), []::VARCHAR[]) AS afternoon,
  COALESCE((SELECT list(first_name || ' ' || last_name ORDER BY last_name, first_name, id) FROM e
            WHERE e.room_id = r.id AND e.date = d.date AND e.shift = 'fullday'), []::VARCHAR[]) AS fullday
FROM rooms r, days d
