-- Register rows rebuilt from deduplicated check-in events.
WITH ev AS (
  SELECT seq, first.child_id AS child_id, first.kind AS kind, first.ts AS ts
  FROM (SELECT seq, min({'received_at': received_at, 'ts': ts, 'site_id': site_id, 'child_id': child_id, 'kind': kind}) AS first
        FROM checkin_events GROUP BY seq)),
days AS (
  SELECT child_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date,
    min(ts) FILTER (WHERE kind = 'in') AS first_in, max(ts) FILTER (WHERE kind = 'in') AS last_in,
    max(ts) FILTER (WHERE kind = 'out') AS last_out
  FROM ev GROUP BY 1, 2)
SELECT child_id, date, last_in AS checked_in_at,
  CASE WHEN last_out >= first_in THEN last_out END AS checked_out_at,
  CASE WHEN last_out >= first_in THEN 'out' ELSE 'in' END AS status
FROM days WHERE first_in IS NOT NULL
