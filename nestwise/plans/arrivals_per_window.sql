-- Check-ins per site in fifteen-minute windows of event time.
SELECT site_id, make_timestamptz(epoch_us(ts) // 900000000 * 900000000) AS window_start,
  make_timestamptz(epoch_us(ts) // 900000000 * 900000000 + 900000000) AS window_end,
  count(DISTINCT seq) AS arrivals, count(DISTINCT child_id) AS children
FROM checkin_events WHERE kind = 'in' AND ts IS NOT NULL GROUP BY 1, 2, 3
