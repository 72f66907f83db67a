-- Register counts, short-staffed rooms and over-full rooms per site and weekday, 2026-02-16 to 2026-04-10.
WITH days AS (SELECT CAST(x AS DATE) AS date FROM range(DATE '2026-02-16', DATE '2026-04-11', INTERVAL 1 DAY) t(x)
              WHERE isodow(x) <= 5),
reg AS (
  SELECT c.site_id, d.date,
    CASE WHEN a.checked_out_at IS NOT NULL THEN 'out' WHEN a.checked_in_at IS NOT NULL THEN 'in' ELSE 'absent' END AS status
  FROM children c CROSS JOIN days d LEFT JOIN attendance a ON a.child_id = c.id AND a.date = d.date
  WHERE c.is_active),
summ AS (
  SELECT site_id, date, count(*) AS total, count(*) FILTER (WHERE status = 'in') AS in_count,
    count(*) FILTER (WHERE status = 'out') AS out_count, count(*) FILTER (WHERE status = 'absent') AS absent_count
  FROM reg GROUP BY 1, 2),
here AS (
  SELECT kid.room_id, reg.date, count(reg.checked_in_at) AS came,
    count(reg.checked_in_at) FILTER (WHERE reg.checked_out_at IS NULL) AS inside
  FROM attendance reg JOIN children kid ON reg.child_id = kid.id AND kid.is_active
  GROUP BY ALL),
load AS (
  SELECT r.id AS room_id, r.site_id, r.max_capacity, d.date,
    coalesce(here.inside, 0) AS children_in,
    coalesce(here.came, 0) AS came,
    CASE r.age_group WHEN 'under_2s' THEN 3 WHEN 'two_to_three' THEN 4 WHEN 'three_plus' THEN 8 END AS ratio
  FROM rooms r CROSS JOIN days d LEFT JOIN here ON here.room_id = r.id AND here.date = d.date),
cells AS (
  SELECT l.*, p.period,
    CASE WHEN ratio IS NULL OR children_in = 0 THEN 0 ELSE ceil(children_in / ratio) END AS required,
    (SELECT count(*) FROM rota_entries e WHERE e.room_id = l.room_id AND e.date = l.date
       AND (e.shift = p.period OR (e.shift = 'fullday' AND p.period <> 'fullday'))) AS effective
  FROM load l, (VALUES ('morning'), ('afternoon'), ('fullday')) p(period)),
rooms_day AS (
  SELECT room_id, site_id, date, bool_or(NOT (required = 0 OR effective >= required)) AS short,
    any_value(came) > any_value(max_capacity) AS over
  FROM cells GROUP BY 1, 2, 3)
SELECT s.site_id, s.date, s.total AS children_total, s.in_count AS checked_in, s.out_count AS checked_out,
  s.absent_count AS absent,
  CAST((SELECT count(*) FROM rooms_day x WHERE x.site_id = s.site_id AND x.date = s.date AND x.short) AS BIGINT) AS rooms_short,
  CAST((SELECT count(*) FROM rooms_day x WHERE x.site_id = s.site_id AND x.date = s.date AND x.over) AS BIGINT) AS rooms_over
FROM summ s
