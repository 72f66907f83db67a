-- Periods short of staff, 2026-02-16 to 2026-04-10: children and staff are
-- counted at every instant at which anything changes in the room.
WITH stay AS (
  SELECT kid.room_id, kid.id AS child_id, reg.checked_in_at AS b,
    CASE WHEN reg.checked_out_at >= reg.checked_in_at THEN reg.checked_out_at
         ELSE (reg.date + INTERVAL 18 HOUR) AT TIME ZONE 'UTC' END AS e
  FROM attendance reg JOIN children kid ON kid.id = reg.child_id AND kid.is_active
  WHERE reg.date BETWEEN DATE '2026-02-16' AND DATE '2026-04-10' AND reg.checked_in_at IS NOT NULL),
duty AS (
  SELECT room_id, (date + CASE shift WHEN 'afternoon' THEN INTERVAL 13 HOUR ELSE INTERVAL 8 HOUR END)
                    AT TIME ZONE 'UTC' AS b,
    (date + CASE shift WHEN 'morning' THEN INTERVAL 13 HOUR ELSE INTERVAL 18 HOUR END) AT TIME ZONE 'UTC' AS e
  FROM rota_entries WHERE date BETWEEN DATE '2026-02-16' AND DATE '2026-04-10'
    AND shift IN ('morning', 'afternoon', 'fullday')),
instants AS (
  SELECT room_id, b AS moment FROM stay WHERE e > b UNION SELECT room_id, e FROM stay WHERE e > b
  UNION SELECT room_id, b FROM duty UNION SELECT room_id, e FROM duty),
levels AS (
  SELECT i.room_id, i.moment, r.site_id,
    CASE r.age_group WHEN 'under_2s' THEN 3 WHEN 'two_to_three' THEN 4 WHEN 'three_plus' THEN 8 END AS ratio,
    (SELECT count(DISTINCT s.child_id) FROM stay s
     WHERE s.room_id = i.room_id AND s.b <= i.moment AND i.moment < s.e) AS kids,
    (SELECT count(*) FROM duty d WHERE d.room_id = i.room_id AND d.b <= i.moment AND i.moment < d.e) AS staff
  FROM instants i JOIN rooms r ON r.id = i.room_id),
short AS (SELECT *, CAST(ceil(kids / ratio) AS BIGINT) - staff AS missing,
            lead(moment) OVER (PARTITION BY room_id ORDER BY moment) AS until,
            row_number() OVER (PARTITION BY room_id ORDER BY moment) AS n
          FROM levels WHERE ratio IS NOT NULL),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY room_id ORDER BY moment) AS run FROM short WHERE missing > 0)
SELECT room_id, min(moment) AS starts_at, max(until) AS ends_at, site_id, max(kids) AS max_children,
  max(missing) AS max_missing
FROM runs GROUP BY room_id, site_id, run
