-- Existing register rows updated by the batch of check-outs.
WITH ev AS (
  SELECT seq, first.child_id AS child_id, first.kind AS kind, first.ts AS ts
  FROM (SELECT seq, min({'received_at': received_at, 'ts': ts, 'site_id': site_id, 'child_id': child_id, 'kind': kind}) AS first
        FROM checkin_events GROUP BY seq)),
outs AS (
  SELECT child_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date, arg_max(ts, seq) AS ts
  FROM ev WHERE kind = 'out' GROUP BY 1, 2)
SELECT a.child_id, a.date, a.checked_in_at, o.ts AS checked_out_at
FROM attendance a JOIN outs o ON a.child_id = o.child_id AND a.date = o.date
