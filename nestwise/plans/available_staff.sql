-- Free staff per slot, 2026-04-13 to 2026-04-17, each shift.
WITH days AS (SELECT CAST(x AS DATE) AS date FROM range(DATE '2026-04-13', DATE '2026-04-18', INTERVAL 1 DAY) t(x)),
slots AS (SELECT d.date, s.shift FROM days d, (VALUES ('morning'), ('afternoon'), ('fullday')) s(shift))
SELECT sl.date, sl.shift, st.id AS staff_id, st.site_id, st.first_name, st.last_name, st.job_title
FROM slots sl
JOIN staff_availability av ON av.day_of_week = dayofweek(sl.date)
JOIN staff st ON st.id = av.staff_id AND st.is_active
WHERE NOT EXISTS (SELECT 1 FROM rota_entries e WHERE e.staff_id = st.id AND e.date = sl.date AND e.shift = sl.shift)
