-- Active children with room name and short age label at 2026-04-10.
SELECT c.id, c.site_id, c.first_name, c.last_name, r.name AS room_name,
  CASE WHEN m < 12 THEN CAST(m AS VARCHAR) || 'mo' ELSE CAST(m // 12 AS VARCHAR) || 'y' END AS age_label
FROM (SELECT *, (2026 - year(dob)) * 12 + 4 - month(dob) AS m FROM children WHERE is_active) c
LEFT JOIN rooms r ON r.id = c.room_id
