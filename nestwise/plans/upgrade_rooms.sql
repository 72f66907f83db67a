-- Rooms with a missing age group filled from the exact name.
SELECT id, site_id, name, max_capacity,
  COALESCE(age_group, CASE name WHEN 'Babies' THEN 'under_2s' WHEN 'Toddlers' THEN 'two_to_three'
                                WHEN 'Pre-School' THEN 'three_plus' WHEN 'After School' THEN 'four_plus' END) AS age_group
FROM rooms
