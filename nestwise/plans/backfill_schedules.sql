-- Four weekly patterns rotated over each site's children in id order.
WITH n AS (SELECT id, (row_number() OVER (PARTITION BY site_id ORDER BY id) - 1) % 4 AS p FROM children)
SELECT id AS child_id, CAST(d AS INTEGER) AS day_of_week
FROM n, unnest(CASE p WHEN 0 THEN [1, 2, 3, 4, 5] WHEN 1 THEN [1, 3, 5] WHEN 2 THEN [2, 3, 4] ELSE [1, 2, 4, 5] END) t(d)
