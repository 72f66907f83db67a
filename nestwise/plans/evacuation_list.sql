-- Children still in the building on 2026-04-10, by the register or by events.
WITH ev AS (
  SELECT seq, first.child_id AS child_id, first.kind AS kind, first.ts AS ts
  FROM (SELECT seq, min({'received_at': received_at, 'ts': ts, 'site_id': site_id, 'child_id': child_id, 'kind': kind}) AS first
        FROM checkin_events GROUP BY seq)),
ids AS (
  SELECT child_id FROM attendance WHERE date = DATE '2026-04-10'
  UNION SELECT child_id FROM ev WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) = DATE '2026-04-10'),
flags AS (
  SELECT child_id,
    EXISTS (SELECT 1 FROM attendance a WHERE a.child_id = i.child_id AND a.date = DATE '2026-04-10'
            AND a.checked_in_at IS NOT NULL AND a.checked_out_at IS NULL) AS in_register,
    COALESCE((SELECT min(ts) FILTER (WHERE kind = 'in') IS NOT NULL
                AND NOT COALESCE(max(ts) FILTER (WHERE kind = 'out') >= min(ts) FILTER (WHERE kind = 'in'), false)
              FROM ev e WHERE e.child_id = i.child_id
                AND CAST(e.ts AT TIME ZONE 'UTC' AS DATE) = DATE '2026-04-10'), false) AS in_events
  FROM ids i)
SELECT f.child_id,
  CASE WHEN c.id IS NOT NULL THEN c.site_id ELSE (
    SELECT min(site_id) FROM (
      SELECT site_id FROM attendance a WHERE a.child_id = f.child_id AND a.date = DATE '2026-04-10'
      UNION ALL SELECT site_id FROM checkin_events e WHERE e.child_id = f.child_id
        AND CAST(e.ts AT TIME ZONE 'UTC' AS DATE) = DATE '2026-04-10')) END AS site_id,
  c.id IS NOT NULL AS found, f.in_register, f.in_events, c.first_name, c.last_name, r.name AS room_name,
  c.allergies, c.medical_notes,
  COALESCE((SELECT list({'name': name, 'relationship': relationship, 'phone': phone, 'priority': priority}
                        ORDER BY priority, id) FROM emergency_contacts x WHERE x.child_id = c.id), []) AS contacts,
  COALESCE((SELECT list(name ORDER BY id) FROM authorised_pickups x WHERE x.child_id = c.id), []::VARCHAR[]) AS pickups
FROM flags f LEFT JOIN children c ON c.id = f.child_id LEFT JOIN rooms r ON r.id = c.room_id
WHERE f.in_register OR f.in_events
