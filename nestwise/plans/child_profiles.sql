-- Every child's profile with ordered lists at 2026-04-10.
WITH c AS (SELECT child_id, list({'name': name, 'relationship': relationship, 'phone': phone, 'priority': priority}
                                 ORDER BY priority, id) AS contacts
           FROM emergency_contacts GROUP BY child_id),
p AS (SELECT child_id, list(name ORDER BY id) AS pickups FROM authorised_pickups GROUP BY child_id),
d AS (SELECT child_id, list(day_of_week ORDER BY day_of_week) AS days FROM child_scheduled_days GROUP BY child_id)
SELECT ch.id, ch.site_id, ch.first_name, ch.last_name, ch.dob, ch.start_date, ch.room_id, r.name AS room_name,
  ch.allergies, ch.medical_notes, ch.is_active,
  CASE WHEN m < 12 THEN CAST(m AS VARCHAR) || ' months old'
       WHEN m % 12 > 0 THEN CAST(m // 12 AS VARCHAR) || 'y ' || CAST(m % 12 AS VARCHAR) || 'mo'
       WHEN m // 12 = 1 THEN '1 year old' ELSE CAST(m // 12 AS VARCHAR) || ' years old' END AS age_label,
  COALESCE(c.contacts, []) AS contacts, COALESCE(p.pickups, []::VARCHAR[]) AS pickups,
  COALESCE(d.days, []::INTEGER[]) AS days
FROM (SELECT *, (2026 - year(dob)) * 12 + 4 - month(dob) AS m FROM children) ch
LEFT JOIN rooms r ON r.id = ch.room_id LEFT JOIN c ON c.child_id = ch.id
LEFT JOIN p ON p.child_id = ch.id LEFT JOIN d ON d.child_id = ch.id
