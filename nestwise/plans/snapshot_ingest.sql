-- Rows read, quarantined and kept per stored table.
WITH b AS (
  SELECT 'rooms' AS table_name, count(*) AS rows_in,
    count(*) FILTER (WHERE id IS NULL OR name IS NULL OR max_capacity IS NULL
                     OR id IN (SELECT id FROM rooms GROUP BY id HAVING count(*) > 1)) AS rows_bad FROM rooms
  UNION ALL SELECT 'children', count(*), count(*) FILTER (WHERE id IS NULL OR first_name IS NULL OR last_name IS NULL
    OR dob IS NULL OR is_active IS NULL OR created_at IS NULL OR id IN (SELECT id FROM children GROUP BY id HAVING count(*) > 1)) FROM children
  UNION ALL SELECT 'emergency_contacts', count(*), count(*) FILTER (WHERE id IS NULL OR child_id IS NULL OR name IS NULL
    OR relationship IS NULL OR phone IS NULL OR priority IS NULL
    OR id IN (SELECT id FROM emergency_contacts GROUP BY id HAVING count(*) > 1)) FROM emergency_contacts
  UNION ALL SELECT 'authorised_pickups', count(*), count(*) FILTER (WHERE id IS NULL OR child_id IS NULL OR name IS NULL
    OR id IN (SELECT id FROM authorised_pickups GROUP BY id HAVING count(*) > 1)) FROM authorised_pickups
  UNION ALL SELECT 'child_scheduled_days', count(*), count(*) FILTER (WHERE id IS NULL OR child_id IS NULL OR day_of_week IS NULL
    OR id IN (SELECT id FROM child_scheduled_days GROUP BY id HAVING count(*) > 1)) FROM child_scheduled_days
  UNION ALL SELECT 'attendance', count(*), count(*) FILTER (WHERE id IS NULL OR child_id IS NULL OR date IS NULL
    OR id IN (SELECT id FROM attendance GROUP BY id HAVING count(*) > 1)) FROM attendance
  UNION ALL SELECT 'staff', count(*), count(*) FILTER (WHERE id IS NULL OR first_name IS NULL OR last_name IS NULL
    OR access_ni_status IS NULL OR is_active IS NULL OR created_at IS NULL
    OR id IN (SELECT id FROM staff GROUP BY id HAVING count(*) > 1)) FROM staff
  UNION ALL SELECT 'staff_availability', count(*), count(*) FILTER (WHERE id IS NULL OR staff_id IS NULL OR day_of_week IS NULL
    OR id IN (SELECT id FROM staff_availability GROUP BY id HAVING count(*) > 1)) FROM staff_availability
  UNION ALL SELECT 'rota_entries', count(*), count(*) FILTER (WHERE id IS NULL OR staff_id IS NULL OR room_id IS NULL
    OR date IS NULL OR shift IS NULL OR id IN (SELECT id FROM rota_entries GROUP BY id HAVING count(*) > 1)) FROM rota_entries)
SELECT table_name, rows_in, rows_bad, rows_in - rows_bad AS rows_out FROM b
