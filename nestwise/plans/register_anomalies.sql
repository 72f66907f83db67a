-- Register rows with a missing or inverted time.
SELECT id, child_id, date,
  CASE WHEN checked_in_at IS NULL THEN 'no_check_in' WHEN checked_out_at < checked_in_at THEN 'out_before_in'
       ELSE 'no_check_out' END AS issue
FROM attendance
WHERE checked_in_at IS NULL OR checked_out_at < checked_in_at
   OR (checked_out_at IS NULL AND date < DATE '2026-04-10')
