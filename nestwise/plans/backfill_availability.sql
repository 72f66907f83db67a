-- Monday to Friday for all staff, Saturday for the listed surnames.
SELECT s.id AS staff_id, CAST(d AS INTEGER) AS day_of_week FROM staff s, range(1, 7) t(d)
WHERE d <= 5 OR s.last_name IN ('Kennan', 'Rathwell')
