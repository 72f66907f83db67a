-- Placeholder contacts and pickups with numbered phones per site.
WITH n AS (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY id) AS r FROM children),
e AS (SELECT id, row_number() OVER (PARTITION BY site_id ORDER BY id) AS e FROM children WHERE id % 2 = 0)
SELECT n.id AS child_id, 'contact' AS kind, n.first_name || ' ' || n.last_name || ' (Parent)' AS name,
  'Parent' AS relationship, '077' || lpad(CAST(n.r AS VARCHAR), 8, '0') AS phone, 1 AS priority FROM n
UNION ALL
SELECT n.id, 'contact', 'Grandparent ' || n.last_name, 'Grandparent', '028 9' || lpad(CAST(e.e AS VARCHAR), 7, '0'), 2
FROM n JOIN e ON e.id = n.id
UNION ALL
SELECT n.id, 'pickup', n.first_name || ' ' || n.last_name || ' (Parent)', NULL, NULL, NULL FROM n
