-- Weekday availability flags per staff member, Monday first.
SELECT s.id,
  EXISTS (SELECT 1 FROM staff_availability a WHERE a.staff_id = s.id AND a.day_of_week = 1) AS mon,
  EXISTS (SELECT 1 FROM staff_availability a WHERE a.staff_id = s.id AND a.day_of_week = 2) AS tue,
  EXISTS (SELECT 1 FROM staff_availability a WHERE a.staff_id = s.id AND a.day_of_week = 3) AS wed,
  EXISTS (SELECT 1 FROM staff_availability a WHERE a.staff_id = s.id AND a.day_of_week = 4) AS thu,
  EXISTS (SELECT 1 FROM staff_availability a WHERE a.staff_id = s.id AND a.day_of_week = 5) AS fri,
  EXISTS (SELECT 1 FROM staff_availability a WHERE a.staff_id = s.id AND a.day_of_week = 6) AS sat,
  EXISTS (SELECT 1 FROM staff_availability a WHERE a.staff_id = s.id AND a.day_of_week = 0) AS sun
FROM staff s
