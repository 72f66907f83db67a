-- First primary and first secondary contact per child.
SELECT child_id,
  arg_min(name, id) FILTER (WHERE priority = 1) AS primary_name,
  arg_min(phone, id) FILTER (WHERE priority = 1) AS primary_phone,
  arg_min(name, id) FILTER (WHERE priority = 2) AS secondary_name,
  arg_min(phone, id) FILTER (WHERE priority = 2) AS secondary_phone
FROM emergency_contacts GROUP BY child_id
