-- Register rows touched by the batch of check-ins of known children.
WITH ev AS (
  SELECT seq, first.child_id AS child_id, first.kind AS kind, first.ts AS ts
  FROM (SELECT seq, min({'received_at': received_at, 'ts': ts, 'site_id': site_id, 'child_id': child_id, 'kind': kind}) AS first
        FROM checkin_events GROUP BY seq)),
ins AS (
  SELECT child_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, arg_max(ts, seq) AS ts
  FROM ev WHERE kind = 'in' AND child_id IN (SELECT id FROM children) GROUP BY 1, 2)
SELECT i.child_id, i.date, i.ts AS checked_in_at, a.checked_out_at
FROM ins i LEFT JOIN attendance a ON a.child_id = i.child_id AND a.date = i.date
