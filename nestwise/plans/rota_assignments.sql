-- Rota rows 2026-04-06 to 2026-04-24 with staff names.
SELECT e.id, e.staff_id, e.room_id, e.date, e.shift, s.first_name, s.last_name
FROM rota_entries e JOIN staff s ON s.id = e.staff_id
WHERE e.date BETWEEN DATE '2026-04-06' AND DATE '2026-04-24'
