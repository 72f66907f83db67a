-- Background-check alerts at 2026-04-10 10:00 UTC.
WITH s AS (
  SELECT id, site_id, access_ni_status,
    CAST(floor((epoch(CAST(access_ni_expiry_date AS TIMESTAMP)) - epoch(TIMESTAMP '2026-04-10 10:00:00')) / 86400) AS INTEGER) AS days_left,
    access_ni_expiry_date
  FROM staff WHERE is_active)
SELECT id, site_id, days_left,
  CASE WHEN access_ni_status = 'expired' THEN 'expired' WHEN access_ni_expiry_date IS NULL THEN NULL
       WHEN days_left < 0 THEN 'expired' WHEN days_left <= 30 THEN 'expiring' END AS alert
FROM s
