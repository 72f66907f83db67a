-- Form prefill for every child.
WITH c AS (SELECT child_id, list(name ORDER BY priority, id) AS names, list(phone ORDER BY priority, id) AS phones
           FROM emergency_contacts GROUP BY child_id),
p AS (SELECT child_id, list(name ORDER BY id) AS names FROM authorised_pickups GROUP BY child_id)
SELECT ch.id, ch.first_name || ' ' || ch.last_name AS child_name,
  CAST(day(ch.dob) AS VARCHAR) || ' ' || strftime(ch.dob, '%B') || ' ' || CAST(year(ch.dob) AS VARCHAR) AS dob_text,
  COALESCE(ch.medical_notes, '') AS medical_notes, COALESCE(ch.allergies, '') AS allergies,
  [COALESCE(c.names[1], ''), COALESCE(c.names[2], ''), COALESCE(c.names[3], ''), COALESCE(c.names[4], '')] AS contact_names,
  [COALESCE(c.phones[1], ''), COALESCE(c.phones[2], ''), COALESCE(c.phones[3], ''), COALESCE(c.phones[4], '')] AS contact_phones,
  [COALESCE(p.names[1], ''), COALESCE(p.names[2], ''), COALESCE(p.names[3], ''), COALESCE(p.names[4], '')] AS pickup_names
FROM children ch LEFT JOIN c ON c.child_id = ch.id LEFT JOIN p ON p.child_id = ch.id
