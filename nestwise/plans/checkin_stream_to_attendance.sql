-- The register after applying every deduplicated event of known children in ts order.
WITH ev AS (
  SELECT first.child_id AS child_id, first.kind AS kind, first.ts AS ts
  FROM (SELECT seq, min({'received_at': received_at, 'ts': ts, 'site_id': site_id, 'child_id': child_id, 'kind': kind}) AS first
        FROM checkin_events GROUP BY seq)),
days AS (
  SELECT child_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date,
    min(ts) FILTER (WHERE kind = 'in') AS first_in, max(ts) FILTER (WHERE kind = 'in') AS last_in,
    max(ts) FILTER (WHERE kind = 'out') AS last_out
  FROM ev WHERE child_id IN (SELECT id FROM children) GROUP BY 1, 2)
SELECT COALESCE(a.child_id, d.child_id) AS child_id, COALESCE(a.date, d.date) AS date,
  COALESCE(a.site_id, (SELECT c.site_id FROM children c WHERE c.id = d.child_id)) AS site_id,
  COALESCE(d.last_in, a.checked_in_at) AS checked_in_at,
  CASE WHEN a.child_id IS NOT NULL THEN COALESCE(d.last_out, a.checked_out_at)
       WHEN d.last_out >= d.first_in THEN d.last_out END AS checked_out_at
FROM attendance a FULL OUTER JOIN days d ON a.child_id = d.child_id AND a.date = d.date
WHERE a.child_id IS NOT NULL OR d.first_in IS NOT NULL
