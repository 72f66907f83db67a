-- Rows breaking a rule of the source schema.
SELECT DISTINCT * FROM (
  SELECT 'rooms' AS table_name, 'not_null' AS rule, 'id' AS column_name, id FROM rooms WHERE id IS NULL
  UNION ALL SELECT 'rooms', 'not_null', 'name', id FROM rooms WHERE name IS NULL
  UNION ALL SELECT 'rooms', 'not_null', 'max_capacity', id FROM rooms WHERE max_capacity IS NULL
  UNION ALL SELECT 'children', 'not_null', 'id', id FROM children WHERE id IS NULL
  UNION ALL SELECT 'children', 'not_null', 'first_name', id FROM children WHERE first_name IS NULL
  UNION ALL SELECT 'children', 'not_null', 'last_name', id FROM children WHERE last_name IS NULL
  UNION ALL SELECT 'children', 'not_null', 'dob', id FROM children WHERE dob IS NULL
  UNION ALL SELECT 'children', 'not_null', 'is_active', id FROM children WHERE is_active IS NULL
  UNION ALL SELECT 'children', 'not_null', 'created_at', id FROM children WHERE created_at IS NULL
  UNION ALL SELECT 'emergency_contacts', 'not_null', 'id', id FROM emergency_contacts WHERE id IS NULL
  UNION ALL SELECT 'emergency_contacts', 'not_null', 'child_id', id FROM emergency_contacts WHERE child_id IS NULL
  UNION ALL SELECT 'emergency_contacts', 'not_null', 'name', id FROM emergency_contacts WHERE name IS NULL
  UNION ALL SELECT 'emergency_contacts', 'not_null', 'relationship', id FROM emergency_contacts WHERE relationship IS NULL
  UNION ALL SELECT 'emergency_contacts', 'not_null', 'phone', id FROM emergency_contacts WHERE phone IS NULL
  UNION ALL SELECT 'emergency_contacts', 'not_null', 'priority', id FROM emergency_contacts WHERE priority IS NULL
  UNION ALL SELECT 'authorised_pickups', 'not_null', 'id', id FROM authorised_pickups WHERE id IS NULL
  UNION ALL SELECT 'authorised_pickups', 'not_null', 'child_id', id FROM authorised_pickups WHERE child_id IS NULL
  UNION ALL SELECT 'authorised_pickups', 'not_null', 'name', id FROM authorised_pickups WHERE name IS NULL
  UNION ALL SELECT 'child_scheduled_days', 'not_null', 'id', id FROM child_scheduled_days WHERE id IS NULL
  UNION ALL SELECT 'child_scheduled_days', 'not_null', 'child_id', id FROM child_scheduled_days WHERE child_id IS NULL
  UNION ALL SELECT 'child_scheduled_days', 'not_null', 'day_of_week', id FROM child_scheduled_days WHERE day_of_week IS NULL
  UNION ALL SELECT 'attendance', 'not_null', 'id', id FROM attendance WHERE id IS NULL
  UNION ALL SELECT 'attendance', 'not_null', 'child_id', id FROM attendance WHERE child_id IS NULL
  UNION ALL SELECT 'attendance', 'not_null', 'date', id FROM attendance WHERE date IS NULL
  UNION ALL SELECT 'staff', 'not_null', 'id', id FROM staff WHERE id IS NULL
  UNION ALL SELECT 'staff', 'not_null', 'first_name', id FROM staff WHERE first_name IS NULL
  UNION ALL SELECT 'staff', 'not_null', 'last_name', id FROM staff WHERE last_name IS NULL
  UNION ALL SELECT 'staff', 'not_null', 'access_ni_status', id FROM staff WHERE access_ni_status IS NULL
  UNION ALL SELECT 'staff', 'not_null', 'is_active', id FROM staff WHERE is_active IS NULL
  UNION ALL SELECT 'staff', 'not_null', 'created_at', id FROM staff WHERE created_at IS NULL
  UNION ALL SELECT 'staff_availability', 'not_null', 'id', id FROM staff_availability WHERE id IS NULL
  UNION ALL SELECT 'staff_availability', 'not_null', 'staff_id', id FROM staff_availability WHERE staff_id IS NULL
  UNION ALL SELECT 'staff_availability', 'not_null', 'day_of_week', id FROM staff_availability WHERE day_of_week IS NULL
  UNION ALL SELECT 'rota_entries', 'not_null', 'id', id FROM rota_entries WHERE id IS NULL
  UNION ALL SELECT 'rota_entries', 'not_null', 'staff_id', id FROM rota_entries WHERE staff_id IS NULL
  UNION ALL SELECT 'rota_entries', 'not_null', 'room_id', id FROM rota_entries WHERE room_id IS NULL
  UNION ALL SELECT 'rota_entries', 'not_null', 'date', id FROM rota_entries WHERE date IS NULL
  UNION ALL SELECT 'rota_entries', 'not_null', 'shift', id FROM rota_entries WHERE shift IS NULL
  UNION ALL SELECT 'rooms', 'primary_key', 'id', id FROM rooms WHERE id IN (SELECT id FROM rooms GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'children', 'primary_key', 'id', id FROM children WHERE id IN (SELECT id FROM children GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'emergency_contacts', 'primary_key', 'id', id FROM emergency_contacts WHERE id IN (SELECT id FROM emergency_contacts GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'authorised_pickups', 'primary_key', 'id', id FROM authorised_pickups WHERE id IN (SELECT id FROM authorised_pickups GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'child_scheduled_days', 'primary_key', 'id', id FROM child_scheduled_days WHERE id IN (SELECT id FROM child_scheduled_days GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'attendance', 'primary_key', 'id', id FROM attendance WHERE id IN (SELECT id FROM attendance GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'staff', 'primary_key', 'id', id FROM staff WHERE id IN (SELECT id FROM staff GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'staff_availability', 'primary_key', 'id', id FROM staff_availability WHERE id IN (SELECT id FROM staff_availability GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'rota_entries', 'primary_key', 'id', id FROM rota_entries WHERE id IN (SELECT id FROM rota_entries GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'child_scheduled_days', 'unique', 'child_id,day_of_week', id FROM child_scheduled_days s
    WHERE (child_id, day_of_week) IN (SELECT (child_id, day_of_week) FROM child_scheduled_days GROUP BY child_id, day_of_week HAVING count(*) > 1)
  UNION ALL SELECT 'attendance', 'unique', 'child_id,date', id FROM attendance
    WHERE (child_id, date) IN (SELECT (child_id, date) FROM attendance GROUP BY child_id, date HAVING count(*) > 1)
  UNION ALL SELECT 'staff_availability', 'unique', 'staff_id,day_of_week', id FROM staff_availability
    WHERE (staff_id, day_of_week) IN (SELECT (staff_id, day_of_week) FROM staff_availability GROUP BY staff_id, day_of_week HAVING count(*) > 1)
  UNION ALL SELECT 'rota_entries', 'unique', 'staff_id,date,shift', id FROM rota_entries
    WHERE (staff_id, date, shift) IN (SELECT (staff_id, date, shift) FROM rota_entries GROUP BY staff_id, date, shift HAVING count(*) > 1)
  UNION ALL SELECT 'child_scheduled_days', 'check', 'day_of_week', id FROM child_scheduled_days WHERE day_of_week NOT BETWEEN 1 AND 5
  UNION ALL SELECT 'staff_availability', 'check', 'day_of_week', id FROM staff_availability WHERE day_of_week NOT BETWEEN 0 AND 6
  UNION ALL SELECT 'rota_entries', 'check', 'shift', id FROM rota_entries WHERE shift NOT IN ('morning', 'afternoon', 'fullday')
  UNION ALL SELECT 'staff', 'check', 'access_ni_status', id FROM staff WHERE access_ni_status NOT IN ('pending', 'clear', 'expired')
  UNION ALL SELECT 'rooms', 'check', 'age_group', id FROM rooms WHERE age_group NOT IN ('under_2s', 'two_to_three', 'three_plus', 'four_plus')
  UNION ALL SELECT 'children', 'foreign_key', 'room_id', id FROM children WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT id FROM rooms WHERE id IS NOT NULL)
  UNION ALL SELECT 'emergency_contacts', 'foreign_key', 'child_id', id FROM emergency_contacts WHERE child_id IS NOT NULL AND child_id NOT IN (SELECT id FROM children WHERE id IS NOT NULL)
  UNION ALL SELECT 'authorised_pickups', 'foreign_key', 'child_id', id FROM authorised_pickups WHERE child_id IS NOT NULL AND child_id NOT IN (SELECT id FROM children WHERE id IS NOT NULL)
  UNION ALL SELECT 'child_scheduled_days', 'foreign_key', 'child_id', id FROM child_scheduled_days WHERE child_id IS NOT NULL AND child_id NOT IN (SELECT id FROM children WHERE id IS NOT NULL)
  UNION ALL SELECT 'attendance', 'foreign_key', 'child_id', id FROM attendance WHERE child_id IS NOT NULL AND child_id NOT IN (SELECT id FROM children WHERE id IS NOT NULL)
  UNION ALL SELECT 'staff_availability', 'foreign_key', 'staff_id', id FROM staff_availability WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT id FROM staff WHERE id IS NOT NULL)
  UNION ALL SELECT 'rota_entries', 'foreign_key', 'staff_id', id FROM rota_entries WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT id FROM staff WHERE id IS NOT NULL)
  UNION ALL SELECT 'rota_entries', 'foreign_key', 'room_id', id FROM rota_entries WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT id FROM rooms WHERE id IS NOT NULL)
) t
