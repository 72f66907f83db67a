-- Places and stored headcount per site and room name, and per site.
WITH h AS (
  SELECT r.site_id, r.name, r.max_capacity,
    (SELECT count(*) FROM children c WHERE c.is_active AND c.room_id = r.id) AS heads
  FROM rooms r)
SELECT site_id, 'room' AS level, name AS room_name, CAST(sum(max_capacity) AS BIGINT) AS places,
  CAST(sum(heads) AS BIGINT) AS headcount, CAST(sum(max_capacity) - sum(heads) AS BIGINT) AS free
FROM h GROUP BY site_id, name
UNION ALL
SELECT site_id, 'site', NULL, CAST(sum(max_capacity) AS BIGINT), CAST(sum(heads) AS BIGINT),
  CAST(sum(max_capacity) - sum(heads) AS BIGINT)
FROM h GROUP BY site_id
