-- The room of each register row's day: that left by the first later move.
SELECT reg.id AS attendance_id, reg.child_id, reg.date, reg.site_id, h.room_id, r.name AS room_name,
  h.room_id IS DISTINCT FROM kid.room_id AS moved_since
FROM attendance reg
LEFT JOIN children kid ON kid.id = reg.child_id
LEFT JOIN LATERAL (
  SELECT CASE WHEN count(*) = 0 THEN kid.room_id ELSE arg_min_null(m.from_room_id, (m.moved_at, m.id)) END AS room_id
  FROM room_moves m
  WHERE m.child_id = reg.child_id AND CAST(m.moved_at AT TIME ZONE 'UTC' AS DATE) > reg.date) h ON true
LEFT JOIN rooms r ON r.id = h.room_id
