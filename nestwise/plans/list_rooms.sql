-- Every room as stored.
SELECT id, site_id, name, max_capacity FROM rooms
